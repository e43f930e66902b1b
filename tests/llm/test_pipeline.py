"""Test the filtering at each corpus pipeline stage, including edge cases and empty input."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tenantlake.llm.frames import stage
from tests.building import make_df
from tests.comparing import sorted_rows
from tests.llm.corpus import apply_random_edits, random_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
CLEAN = set(range(200))
TOXIC = set(range(200, 300))


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    question = random_text(rng, 15)
    rows = [
        (i, random_text(rng, 150, lang), lang)
        for i, lang in zip(CLEAN, ["en", "de"] * 100)
    ]
    # "grawlix" is a test placeholder for toxic language.
    rows += [(i, f"{random_text(rng, 150)} grawlix", "en") for i in TOXIC]
    rows += [
        (300, None, "en"),
        (301, "", None),
        (302, "1 2 3", "de"),
        (None, random_text(rng, 9), "en"),
    ]
    rows += [
        (310, rows[0][1], None),
        (311, apply_random_edits(rng, rows[1][1], 1), "de"),
        rows[2],
    ]
    rows += [(320, f"{random_text(rng, 30_000)} {question.title()}", "en")]
    labels = [(i, 1, int(i in TOXIC)) for i in range(0, 300, 2)] + [
        (1, None, None),
        (None, 0, 0),
    ]
    tables = {
        "documents": with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, question), (None, None)]
        ),
        "labels": make_df(spark, "doc_id long, quality int, toxic int", labels),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, export):
    original_df = docs = spark.read.parquet(f"{export}/documents.parquet")
    removed_ids = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, stage(stage_fn(spark, docs, export), name)
        assert docs.dtypes == original_df.dtypes and set(sorted_rows(docs)) <= set(
            sorted_rows(input_df)
        )
        removed_ids[name] = {row[0] for row in input_df.collect()} - {
            row[0] for row in docs.collect()
        }
    removed_by_mixing = removed_ids.pop("mixing")
    assert removed_ids == {
        "language_id": {300, 301, 302},
        "near_duplicates": {None, 310, 311},
        "decontamination": {320},
    }
    assert removed_by_mixing <= TOXIC and len(removed_by_mixing) > 90

    result_df = corpus_pipeline.run(spark, export)
    assert sorted_rows(result_df, "doc_id") == sorted_rows(docs, "doc_id")


def test_each_stage_handles_empty_input(spark, export):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert (
            stage_fn(spark, make_df(spark, DOCUMENTS_SCHEMA, []), export).collect()
            == []
        )
