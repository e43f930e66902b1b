"""Tests for lookup table balance and stability, and for shard assignment."""

from __future__ import annotations

from collections import Counter

import pytest

from tenantlake.errors import ParameterError
from tenantlake.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.comparing import explain_plan, sorted_rows
from tests.llm.corpus import make_documents, with_clashing_columns


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(50), 65_537)
    assert set(Counter(lookup_table).values()) == {1310, 1311} and set(
        lookup_table
    ) == set(range(50))
    assert build_lookup_table(range(49, -1, -1), 65_537) == lookup_table


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50), 65_537)
    after = build_lookup_table(range(1, 50), 65_537)
    assert sum(old not in (0, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9), ([1], 2**31 - 1)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ParameterError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_sharded_by_lookup_table_and_round_trip(spark, tmp_path):
    rows = [(doc_id, "a hot text") for doc_id in range(2000)]
    rows += [
        (None, None),
        (None, ""),
        (None, "x" * 500_000),
        (7, None),
        (7, "a hot text"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    sharded_df = assign_shards(docs_df, [3, 5, 8, 13], 1009)
    lookup_table = build_lookup_table([3, 5, 8, 13], 1009)
    sharded_rows = sharded_df.collect()
    assert sorted(sharded_df.columns) == sorted(docs_df.columns) and len(
        sharded_rows
    ) == len(rows)
    assert all(row.shard == lookup_table[row.slot] for row in sharded_rows)
    assert len({row.shard for row in sharded_rows if row.doc_id == 7}) == 1
    assert max(Counter(row.shard for row in sharded_rows).values()) < 570
    assert "BroadcastHashJoin" in explain_plan(
        sharded_df
    ) and "hashpartitioning" not in explain_plan(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    single_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=5"))
    assert sorted_rows(single_shard_df, "doc_id", "text") == sorted_rows(
        sharded_df.filter("shard = 5"), "doc_id", "text"
    )


def test_empty_input_without_text_column_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, {}).drop("text"), [1], 7).collect() == []
