"""Test domain posteriors on unlabelled text and sampling rates against the least-squares optimum."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tenantlake.errors import ParameterError
from tenantlake.llm.domains import DomainModel, train_domain_model
from tenantlake.llm.mixing import sample_mixture, fit_mixture
from tests.building import make_df
from tests.comparing import explain_plan, sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, domain string"
TOPICS = {
    "code": ["def", "return"],
    "law": ["whereas", "hereby"],
    "news": ["today", "said"],
}
DOMAIN_BY_DOC_ID = ["news", "news", "news", "code", "code", "law"] * 100


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, rng.randint(5, 60))} {rng.choice(TOPICS[d]).upper()}"
        for d in DOMAIN_BY_DOC_ID
    ]
    edge_cases = [
        (-1, None),
        (-2, " "),
        (-3, "x " * 1000 + "def hereby"),
        (None, "def"),
        (0, texts[0]),
    ]
    return with_clashing_columns(
        make_documents(spark, [*enumerate(texts), *edge_cases])
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [
        *enumerate(DOMAIN_BY_DOC_ID[:420]),
        (0, "news"),
        (1, None),
        (None, "x"),
        (9999, "absent"),
    ]
    return train_domain_model(
        docs, make_df(spark, LABELS_SCHEMA, labels), sample_documents=180
    )


def weighted_token_totals(mixture):
    rows = mixture.rates.collect()
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_classifies_unlabelled_documents_and_splits_mixed_domain_posteriors(
    docs, model
):
    mixture = fit_mixture(docs, model, dict.fromkeys(TOPICS, 1))
    rows_by_id = collect_by_id(mixture.rates)
    assert model.markers == {domain: sorted(words) for domain, words in TOPICS.items()}
    predicted_domains = [
        model.domains[np.argmax(rows_by_id[i].posteriors)] for i in range(420, 600)
    ]
    assert predicted_domains == DOMAIN_BY_DOC_ID[420:]
    assert min(rows_by_id[-3].posteriors[:2]) > 0.2
    assert [rows_by_id[i].n_tokens for i in (-1, -2, -3)] == [0, 0, 1002]
    assert weighted_token_totals(mixture) == pytest.approx(
        [mixture.available["law"]] * 3, rel=0.03
    )
    assert "Python" not in explain_plan(mixture.rates)


def test_feasible_targets_are_met_and_sample_matches_rates(docs, model):
    mixture = fit_mixture(
        docs, model, {"code": 3, "law": 6, "news": 1}, tokens=15_000, max_rate=4
    )
    assert weighted_token_totals(mixture) == pytest.approx([4500, 9000, 1500], rel=1e-3)
    rows = mixture.rates.collect()
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        15_000, rel=0.1
    )
    sampled_df = sample_mixture(docs, mixture)
    assert sampled_df.columns == docs.columns
    copies = {row.doc_id: row.copies for row in rows if row.copies}
    assert Counter(row.doc_id for row in sampled_df.collect()) == copies


def test_infeasible_targets_converge_to_constrained_optimum(spark):
    likelihoods = {
        "a": [0, -1],
        "b": [-2, 0],
        "no marker 0": [0, 0],
        "no marker 1": [0, 0],
    }
    soft_model = DomainModel({"x": ["a"], "y": ["b"]}, [0.0, 0.0], likelihoods)
    docs = make_documents(spark, enumerate(["a", "a a a", "b b", "a b", "c c c c"]))
    mixture = fit_mixture(docs, soft_model, {"x": 1, "unknown": 5}, tolerance=1e-7)
    residuals = (weighted_token_totals(mixture) - [*mixture.targets.values()]) / [
        *mixture.available.values()
    ]
    for row in mixture.rates.collect():
        next_rate = np.clip(row.rate - residuals @ row.posteriors, 0, 1)
        assert row.rate == pytest.approx(next_rate, abs=1e-3)


def test_empty_labels_or_documents_skip_reweighting(spark, model):
    docs = make_documents(spark, {1: "word " * 100_000})
    untrained = train_domain_model(docs, make_df(spark, LABELS_SCHEMA, []))
    assert sorted_rows(fit_mixture(docs, untrained, {"x": 1}).rates) == [
        (1, 100_000, [], 1.0, 1)
    ]
    assert (
        fit_mixture(make_documents(spark, {}), model, {"law": 1}).rates.collect() == []
    )


@pytest.mark.parametrize("weights", [{}, {"law": 0}, {"law": 2, "code": -1}])
def test_rejects_invalid_weights(docs, model, weights):
    with pytest.raises(ParameterError):
        fit_mixture(docs, model, weights)
