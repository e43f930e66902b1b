"""Tests for SCD Type 1 and Type 2 merges against a row-by-row reference implementation."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, datetime

import pytest

from tenantlake.errors import MappingError
from tenantlake.functions.text import case_insensitive_text, exact_value
from tenantlake.operators import scd
from tenantlake.operators.merge_spec import FactSpec, MergeSpec
from tenantlake.plans import gold_load
from tenantlake.plans.run import Run
from tenantlake.schemas import OPEN_END_DATE
from tenantlake.sources.table import IdempotencyKey
from tests.building import data_files, make_df, mapped, may_date, table
from tests.comparing import in_order, sorted_rows
from tests.merge_model import normalize_caseless, reference_merge

STAGED_SCHEMA = "id int, price int, size int, name string, brand string, tenant_id string, ingestion_date date"
DIMENSION_SCHEMA = STAGED_SCHEMA + ", valid_from date, valid_to date, is_active boolean"
APRIL_FIRST = date(2026, 4, 1)

# A change to size alone creates no new version, and brand is overwritten only when name changes.
MERGE_SPEC = MergeSpec(
    "items",
    {name: f"`{name}`" for name in ("id", "price", "size", "name", "brand")},
    business_key=["id"],
    type1=["name", "brand"],
    type1_tracked=["name"],
    type2_tracked=["price"],
)
FACT_SPEC = FactSpec(
    "facts",
    ["tenant_id", "id"],
    ["buyer", "qty", "version"],
    ["qty", "version"],
    ["version"],
)


def make_random_tables(spark, days):
    """Build a dimension with duplicates and null flags, and at most one staged row per key and day."""
    rng = random.Random(len(days))

    def make_item(item_id, tenant_id, day):
        name = rng.choice(["n", "n", "N ", "m", None, "<null>"])
        price = rng.choice([1, 1, 1, 2, None])
        size = rng.randrange(3)
        brand = rng.choice("xyz")
        return (item_id, price, size, name, brand, tenant_id, day)

    keys = [(item_id, tenant_id) for item_id in range(150) for tenant_id in "ab"]
    dimension_rows = [
        (
            *make_item(*key, APRIL_FIRST),
            APRIL_FIRST,
            OPEN_END_DATE,
            rng.choice([True, True, True, False, None]),
        )
        for key in keys
        for _ in range(rng.randrange(4))
    ]
    staged_rows = [
        make_item(*key, day) for key in keys for day in days if rng.random() < 0.7
    ]
    return make_df(
        spark, DIMENSION_SCHEMA, dimension_rows + dimension_rows[:20]
    ), make_df(spark, STAGED_SCHEMA, staged_rows)


def modelled(dimension_df, staged_df, normalizer=None):
    rows = reference_merge(
        dimension_df.toArrow().to_pylist(),
        staged_df.toArrow().to_pylist(),
        MERGE_SPEC,
        normalizer,
    )
    return in_order(tuple(row[name] for name in dimension_df.columns) for row in rows)


@pytest.mark.parametrize(
    "comparison, form",
    [(exact_value, None), (case_insensitive_text, normalize_caseless)],
)
def test_merge_matches_reference_and_is_idempotent(spark, comparison, form):
    dimension_df, staged_df = make_random_tables(spark, [may_date(6)])
    spec = replace(MERGE_SPEC, comparison=comparison)
    expected = modelled(dimension_df, staged_df, form)
    for target_df in (dimension_df, make_df(spark, DIMENSION_SCHEMA, expected)):
        merged_df = scd.with_history(
            target_df, scd.merge_active(target_df, staged_df, spec, may_date(6))
        )
        assert sorted_rows(merged_df) == expected


@pytest.mark.parametrize(
    "comparison, form",
    [(exact_value, None), (case_insensitive_text, normalize_caseless)],
)
def test_replay_matches_sequential_daily_merges(spark, comparison, form):
    dimension_df, daily_df = make_random_tables(
        spark, [may_date(day) for day in range(1, 7)]
    )
    replayed_df = scd.replay_active(
        dimension_df, daily_df, replace(MERGE_SPEC, comparison=comparison)
    )
    assert sorted_rows(scd.with_history(dimension_df, replayed_df)) == modelled(
        dimension_df, daily_df, form
    )


def test_previews_report_new_changed_and_overwritten_rows(spark):
    dimension_rows = [
        (n, 1, 1, "n", "x", "a", APRIL_FIRST, APRIL_FIRST, OPEN_END_DATE, n > 1)
        for n in range(5)
    ]
    staged_rows = [
        (1, 1, 1, "n", "x"),
        (2, 2, 1, "m", "x"),
        (3, 1, 1, "m", "y"),
        (4, 1, 2, "n", "y"),
    ]
    dimension_df = make_df(spark, DIMENSION_SCHEMA, dimension_rows)
    staged_df = make_df(
        spark, STAGED_SCHEMA, [(*row, "a", may_date(6)) for row in staged_rows]
    )
    preview_df = scd.change_set(dimension_df, staged_df, MERGE_SPEC)
    changes = sorted_rows(preview_df, "id", "change_type", "changed_columns")
    assert changes == [(1, "New", None), (2, "Changed", "price")]
    overwritten = sorted_rows(
        scd.type1_updates(dimension_df, staged_df, MERGE_SPEC, ["name", "brand"])
    )
    assert overwritten == [("a", 3, APRIL_FIRST, "n", "m", "x", "y")]


def test_merge_latest_extends_history_without_rewriting_expired_rows(spark, lake):
    rows_by_day = {
        6: [(1, 5, "widget"), (2, 6, "gear")],
        7: [(1, 7, "widget"), (2, 6, "gear XL"), (None, 1, "keyless")],
        8: [(1, 7, "widget v2"), (2, 8, "gear XL")],
    }
    silver_rows, expired_files = [], set()
    for day, rows in rows_by_day.items():
        silver_rows += [
            (item_id, price, 0, name, "x", "a", may_date(day))
            for item_id, price, name in rows
        ]
        run = Run(lake, run_time=datetime(2026, 5, day))
        gold_load.merge_latest(
            run, make_df(spark, STAGED_SCHEMA, silver_rows), MERGE_SPEC
        )
        files = set(lake.dimension("items").read().inputFiles())
        assert expired_files <= files
        expired_files = {file for file in files if "/is_active=false/" in file}
    output_cols = ("id", "price", "name", "valid_from", "valid_to")
    stored_rows = sorted_rows(lake.dimension("items").read(), *output_cols)
    assert stored_rows == [
        (1, 5, "widget", may_date(6), may_date(7)),
        (1, 7, "widget v2", may_date(7), OPEN_END_DATE),
        (2, 6, "gear XL", may_date(6), may_date(8)),
        (2, 8, "gear XL", may_date(8), OPEN_END_DATE),
    ]
    assert sorted_rows(lake.quarantine("items").read(), "name", scd.REJECT_REASON) == [
        ("keyless", "NULL:id")
    ]


def test_merge_rewrites_only_files_with_changed_keys_and_rerun_is_noop(
    spark, run, lake
):
    def merge_and_list_files(*rows):
        source_rows = [
            (item_id, 1, 0, name, "x", tenant_id, may_date(6))
            for tenant_id, item_id, name in rows
        ]
        gold_load.merge_latest(
            run, make_df(spark, STAGED_SCHEMA, source_rows), MERGE_SPEC
        )
        return set(lake.dimension("items").read().inputFiles())

    unchanged_rows = [("a", 1, "n"), ("b", 1, "n"), ("a", None, "keyless")]
    initial_files = merge_and_list_files(*unchanged_rows)
    files_after_insert = merge_and_list_files(*unchanged_rows, ("a", 2, "n"))
    assert (
        merge_and_list_files(*unchanged_rows, ("a", 2, "renamed")) & files_after_insert
        == initial_files
    )
    files_before_rerun = data_files(lake)
    merge_and_list_files(*unchanged_rows, ("a", 2, "renamed"))
    assert data_files(lake) == files_before_rerun
    assert sorted_rows(lake.dimension("items").read_tenant("a"), "name") == [
        ("n",),
        ("renamed",),
    ]


def test_quarantines_each_distinct_null_key_row(spark, lake):
    rows = [(None, 1, 1, name, "x", "a", may_date(1)) for name in ("n", "n", "m", None)]
    gold_load.replay_days(
        lake,
        make_df(spark, STAGED_SCHEMA, rows),
        MERGE_SPEC,
        IdempotencyKey("backfill"),
    )
    assert sorted_rows(lake.quarantine("items").read(), "name") == [
        (None,),
        ("m",),
        ("n",),
    ]


def test_invalid_row_rolls_back_only_its_own_tenant(spark, run, lake):
    rows = [
        (1, 1, 1, "n", "x", "a"),
        (None, 1, 1, "n", "x", "a"),
        (1, 1, 1, "n", "x", "b"),
    ]
    source_df = make_df(spark, STAGED_SCHEMA, [(*row, may_date(6)) for row in rows])
    assert gold_load.merge_strictly(run, source_df, MERGE_SPEC) == ["a"]
    assert sorted_rows(lake.dimension("items").read(), "tenant_id") == [("b",)]
    rollbacks = sorted_rows(
        lake.control("merge_rollbacks").read(), "tenant_id", scd.REJECT_REASON
    )
    assert rollbacks == [("a", "NULL:id")]


def test_restarted_replay_creates_no_spurious_versions(spark, lake):
    source_df = make_df(
        spark,
        STAGED_SCHEMA,
        [(1, day % 2, 1, "n", "x", "a", may_date(day)) for day in (1, 2, 3)],
    )
    for _ in range(2):
        gold_load.replay_days(lake, source_df, MERGE_SPEC, IdempotencyKey("catch-up"))
    stored_rows = sorted_rows(
        lake.dimension("items").read(), "valid_from", "valid_to", "price"
    )
    assert stored_rows == [
        (may_date(1), may_date(2), 1),
        (may_date(2), may_date(3), 0),
        (may_date(3), OPEN_END_DATE, 1),
    ]


def test_merge_spec_uses_active_mappings_and_requires_complete_key(spark):
    rows = [
        mapped("items", "item_key", "is_primary_key", source_column="id"),
        mapped("items", "price", "is_scd_type2", "track_changes"),
        mapped("items", "size", "is_scd_type2"),
        mapped("items", "name", "is_scd_type1", "track_changes"),
        mapped("items", "brand", "is_scd_type1"),
        mapped("items", "brand", "is_scd_type2", "track_changes", is_active=None),
        mapped("keyless", "name"),
        mapped("half_keyed", "id", "is_primary_key"),
        mapped("half_keyed", None, "is_primary_key", source_column="site"),
    ]
    mapping_df = table(spark, "column_mapping", rows)
    spec = MergeSpec.read(mapping_df, "items")
    assert (spec.key, spec.sources["item_key"]) == (["tenant_id", "item_key"], "`id`")
    assert (spec.type1, spec.type1_tracked) == (["brand", "name"], ["name"])
    assert spec.type2_tracked == ["price"]
    with pytest.raises(MappingError, match="no primary key"):
        MergeSpec.read(mapping_df, "keyless")
    with pytest.raises(MappingError, match="site"):
        MergeSpec.read(mapping_df, "half_keyed")


def test_unmapped_key_raises_before_any_write(spark, run, lake):
    spec = replace(MERGE_SPEC, business_key=["item_key"])
    with pytest.raises(MappingError, match="item_key"):
        gold_load.merge_latest(run, make_df(spark, STAGED_SCHEMA, []), spec)
    assert data_files(lake) == set()


def upsert_and_list_files(lake, day, rows):
    ddl = "tenant_id string, id int, buyer string, qty int, version int"
    gold_load.upsert_facts(
        Run(lake, run_time=datetime(2026, 5, day)),
        make_df(lake.spark, ddl, [("a", *row) for row in rows]),
        FACT_SPEC,
    )
    return set(lake.facts("facts").read().inputFiles())


def test_repeated_or_stale_batch_adds_no_files_or_quarantine_rows(lake):
    batch = [(1, "x", 1, 5), (None, "x", 1, 1), (None, "y", 1, 1)]
    upsert_and_list_files(lake, 1, batch)
    files_before_rerun = data_files(lake)
    upsert_and_list_files(lake, 2, [*batch, (1, "stale", 2, 4)])
    assert data_files(lake) == files_before_rerun
    assert sorted_rows(lake.quarantine("facts").read(), "buyer") == [("x",), ("y",)]


def test_upsert_does_not_rewrite_date_partitions_without_matching_keys(lake):
    initial_files = upsert_and_list_files(lake, 1, [(1, "x", 1, 1)])
    files_after_insert = upsert_and_list_files(lake, 2, [(2, "x", 1, 1)])
    assert (
        upsert_and_list_files(lake, 3, [(2, "x", 5, 2)]) & files_after_insert
        == initial_files
    )
    assert sorted_rows(lake.facts("facts").read(), "id", "qty") == [(1, 1), (2, 5)]


def test_upsert_applies_only_newer_versions_to_configured_columns(lake):
    batches = {
        3: [(1, "x", 1, 1), (2, "x", 1, 5), (3, "x", 1, None), (None, "x", 1, 1)],
        6: [
            (1, "y", None, 2),
            (1, "y", 9, 1),
            (2, "y", 2, 5),
            (3, "y", 2, 0),
            (4, "y", 2, 1),
        ],
    }
    for day, rows in [*batches.items(), (7, batches[6])]:
        upsert_and_list_files(lake, day, rows)
    assert sorted_rows(lake.facts("facts").read().drop("tenant_id")) == [
        (1, "x", None, 2, may_date(3), may_date(6)),
        (2, "x", 1, 5, may_date(3), may_date(3)),
        (3, "x", 2, 0, may_date(3), may_date(6)),
        (4, "y", 2, 1, may_date(6), may_date(6)),
    ]
    assert sorted_rows(lake.quarantine("facts").read(), "id") == [(None,)]
