"""Test the byte network's gradients and language identification on unseen text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tenantlake.llm.byte_network import FILTERS, WIDTHS, ByteNetwork, to_byte_windows
from tenantlake.llm.language_id import (
    identify_languages,
    keep_languages,
    train_language_model,
)
from tests.building import make_df
from tests.comparing import explain_plan, sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    languages = ["en"] * 200 + ["de"] * 15 + ["ja"] * 15
    rows = [
        (doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_cases = [
        (None, random_text(rng, 9), "en"),
        (1, None, "xx"),
        (1, "12 !", "yy"),
        (2, "word", None),
    ]
    return make_df(spark, LABELLED_SCHEMA, rows + edge_cases * 2)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        with_clashing_columns(labelled), sample_documents=90, steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(size=(width, 256, FILTERS)) for width in WIDTHS]
    network = ByteNetwork(
        kernels, rng.normal(0, 0.05, (len(WIDTHS) * FILTERS, 3)), np.zeros(3)
    )
    texts = [rng.bytes(128) for _ in range(4)]
    labels = np.array([0, 1, 2, 0])

    def compute_loss():
        return -np.log(network.classify(texts)[range(4), labels]).mean()

    gradients = network.gradients(to_byte_windows(texts)[0], labels)
    for weight, gradient in zip(
        [*kernels, network.dense, network.bias], gradients, strict=True
    ):
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-7, weight.shape)
        weight += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 50
    docs = make_documents(
        spark,
        enumerate(random_text(rng, rng.randint(4, 80), lang) for lang in languages),
    )
    predictions = collect_by_id(identify_languages(docs, model))
    assert model.languages == ("de", "en", "ja")
    assert (
        np.mean([predictions[i].lang_pred == lang for i, lang in enumerate(languages)])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(
        labelled.repartition(5), sample_documents=90, steps=150
    )
    assert np.array_equal(retrained.network.dense, model.network.dense)


def test_handles_edge_cases_and_reads_beyond_prefix_of_long_text(spark, model):
    rng = random.Random(3)
    long_text = f"{random_text(rng, 10_000)} {random_text(rng, 30_000, 'de')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🔩"),
        (4, long_text),
        *[(None, random_text(rng, 20, "ja"))] * 2,
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    result_df = identify_languages(docs, model)
    assert sorted_rows(result_df.selectExpr("doc_id", "lang_pred", "score > 0")) == [
        *[(None, "ja", True)] * 2,
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        (4, "de", True),
    ]
    filtered_df = keep_languages(docs, model, ("de",))
    assert (filtered_df.columns, sorted_rows(filtered_df, "doc_id", "score")) == (
        docs.columns,
        [(4, "extra")],
    )
    assert (
        explain_plan(result_df).count("classify(")
        == explain_plan(filtered_df).count("classify(")
        == 1
    )


def test_untrained_model_predicts_undetermined(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    untrained = train_language_model(empty_df)
    assert identify_languages(empty_df, untrained).collect() == []
    result_df = identify_languages(make_documents(spark, {1: "word"}), untrained)
    assert sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]
    filtered_df = keep_languages(make_documents(spark, {1: "word", 2: "7"}), untrained)
    assert sorted_rows(filtered_df) == [(1, "word")]
