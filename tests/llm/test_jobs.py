"""Test the corpus jobs on exported data against brute-force references and held-out labels."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tenantlake.llm import jobs, sql
from tests.building import override_settings
from tests.comparing import sorted_rows
from tests.llm import (
    test_chunk_dedup,
    test_decontamination,
    test_jaccard_join,
    test_neighbours,
    test_suffix_dedup,
    test_token_store,
)
from tests.llm.corpus import collect_by_id


@pytest.fixture(scope="module")
def export(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(export):
    return read_column_dict(export, "documents", "doc_id", "text")


def read_column_dict(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def run_reference_query(data_dir, query):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return sorted(conn.sql(query).fetchall())


def check_schema(df, ddl):
    assert ", ".join(map(" ".join, df.dtypes)).startswith(ddl)
    return df


def test_token_ids(spark, export, texts):
    ids = test_token_store.reference_token_ids(
        test_token_store.WORD_BPE, list(texts.values())
    )
    counts = [len(tokens) + 1 for tokens in ids]
    checksums = [zlib.crc32(np.array([*tokens, 1], "<u4")) for tokens in ids]
    ddl = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    result_df = check_schema(jobs.token_ids(spark, export), ddl).drop("stored_bytes")
    assert sorted_rows(result_df) == list(
        zip(texts, accumulate(counts, initial=0), counts, checksums)
    )


def test_chunk_deduplication(spark, export, texts):
    expected = [
        (i, n, deduped)
        for i, (n, _, deduped) in test_chunk_dedup.reference_dedup(texts).items()
    ]
    result_df = jobs.chunk_deduplication(spark, export)
    assert sorted_rows(result_df, "doc_id", "n_repeated", "text") == expected


def test_suffix_deduplication(spark, export, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    ddl = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert sorted_rows(check_schema(jobs.suffix_deduplication(spark, export), ddl)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, (spans, deduped) in test_suffix_dedup.brute_force(
            texts, 200
        ).items()
    ]


def test_jaccard_classes(spark, export, texts):
    ddl = "doc_id bigint, n_shingles bigint, component_id bigint"
    result_df = check_schema(jobs.jaccard_classes(spark, export), ddl)
    expected = test_jaccard_join.brute_force(texts, 4, 85)
    assert (
        sorted_rows(result_df)
        == expected
        == run_reference_query(export, sql.JACCARD_CLASSES)
    )


def test_language_predictions(spark, export):
    languages = read_column_dict(export, "documents", "doc_id", "lang")
    ddl = "doc_id bigint, held_out boolean, lang_pred string, score double"
    predictions = collect_by_id(
        check_schema(jobs.language_predictions(spark, export), ddl)
    )
    held_out = [i for i in languages if zlib.crc32(str(i).encode()) % 4 == 2]
    assert [i for i in languages if predictions[i].held_out] == held_out
    assert np.mean([predictions[i].lang_pred == languages[i] for i in held_out]) >= 0.97


def test_nearest_vectors(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    vectors = np.array(
        list(read_column_dict(data_dir, "embeddings", "vec_id", "embedding").values())
    )
    expected = test_neighbours.brute_force(vectors, range(0, len(vectors), 20), 20)
    ddl = "query_id bigint, rank int, vec_id bigint, score double"
    actual = sorted_rows(check_schema(jobs.nearest_vectors(spark, data_dir), ddl))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(score - vectors[query_id] @ vectors[i]) < 1e-14
        for query_id, _, i, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_benchmark_contamination(spark, export, texts):
    items = read_column_dict(export, "benchmark", "item_id", "text").items()
    expected = zip(texts, test_decontamination.brute_force(texts.values(), items))
    ddl = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string"
    actual = sorted_rows(check_schema(jobs.benchmark_contamination(spark, export), ddl))
    assert actual == run_reference_query(export, sql.BENCHMARK_CONTAMINATION)
    assert actual == [
        (
            doc_id,
            n_words,
            len(matches),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(matches),
        )
        for doc_id, (n_words, matches, ids) in expected
    ]


def test_pseudonymised_texts(spark, export, texts):
    with pytest.warns(UserWarning, match="anyone can undo"):
        jobs.pseudonymised_texts(spark, export)
    with override_settings(spark, {jobs.SECRET_SETTING: "made up for the test"}):
        rows_by_id = collect_by_id(jobs.pseudonymised_texts(spark, export))
    pii_pattern = re.compile(r"[\w.]+@[\w.]+\w|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+")
    for doc_id, text in texts.items():
        assert not any(
            value in rows_by_id[doc_id].text for value in pii_pattern.findall(text)
        )
        assert (rows_by_id[doc_id].text == text) == (rows_by_id[doc_id].n_replaced == 0)


def test_mixture_rates(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rates_pdf = jobs.mixture_rates(spark, data_dir).toPandas().set_index("doc_id")
    sampled_tokens = rates_pdf.rate * rates_pdf.n_tokens
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        assert (
            sampled_tokens * rates_pdf[f"p_{domain}"]
        ).sum() / sampled_tokens.sum() == pytest.approx(weight, abs=0.003)
    toxic_labels = read_column_dict(data_dir, "labels", "doc_id", "toxic")
    assert (
        (rates_pdf.p_toxic[list(toxic_labels)] > 0.5) == list(toxic_labels.values())
    ).mean() >= 0.95


def test_shard_placement(spark, export, texts):
    rows_by_id = collect_by_id(jobs.shard_placement(spark, export, n_shards=4))
    assert rows_by_id.keys() == texts.keys() and {
        row.shard for row in rows_by_id.values()
    } == {0, 1, 2, 3}
