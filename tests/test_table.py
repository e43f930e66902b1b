"""Tests for table replace, append and atomic publish operations."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructField

from tenantlake.errors import ConcurrentWriteError, MissingDataError, SchemaError
from tenantlake.plans.upkeep import compact
from tenantlake.schemas import STRING
from tenantlake.sources import publish
from tenantlake.sources.storage import Folder
from tenantlake.sources.table import Transaction, IdempotencyKey
from tests.building import make_df, may_date, local_path
from tests.comparing import sorted_rows

TABLE_SCHEMA = "id int, tenant_id string, ingestion_date date"
STORED_ROWS = [(1, "a", may_date(6)), (2, "a", may_date(7)), (3, "b", may_date(6))]


def read_raw_parquet(table):
    return table.spark.read.parquet(table.path)


@pytest.fixture
def items(spark, lake):
    table = lake.silver("items")
    table.replace(make_df(spark, TABLE_SCHEMA, STORED_ROWS))
    return table


def test_replace_partition_leaves_other_files_untouched(spark, items):
    other_files = (
        p
        for p in local_path(items).rglob("*.parquet")
        if not p.match("tenant_id=a/*-06/*")
    )
    mtimes = {path: path.stat().st_mtime_ns for path in other_files}
    evolved_df = make_df(
        spark, TABLE_SCHEMA + ", extra string", [(9, "a", may_date(6), "x")]
    )
    items.replace(evolved_df, [("a", may_date(6))])
    assert sorted_rows(items.read(), "id", "extra") == [(2, None), (3, None), (9, "x")]
    assert len(mtimes) == 2 and mtimes == {
        path: path.stat().st_mtime_ns for path in mtimes
    }


def test_replace_with_empty_dataframe_clears_partition(spark, items):
    items.replace(make_df(spark, TABLE_SCHEMA, []), [("a", may_date(6))])
    assert sorted_rows(items.read()) == STORED_ROWS[1:]


def test_rejects_rows_outside_partition_or_with_mismatched_types(spark, items):
    with pytest.raises(SchemaError, match="outside"):
        items.replace(
            make_df(spark, TABLE_SCHEMA, [(9, "b", may_date(6))]), [("a", may_date(6))]
        )
    with pytest.raises(SchemaError, match="id is int"):
        items.append(items.read().withColumn("id", lit("x")))
    assert sorted_rows(items.read()) == STORED_ROWS


@pytest.mark.parametrize("area", ["silver", "warehouse"])
def test_edge_case_tenant_ids_round_trip_without_collisions(spark, lake, area):
    ids = [
        "007",
        "7",
        "o'vell",
        "north yard",
        "a/b",
        "50%",
        "t*",
        "[x]",
        "ünï",
        "a=b",
        "A=b",
        "",
    ]
    table = getattr(lake, area)("items")
    table.replace(
        make_df(
            spark,
            TABLE_SCHEMA,
            [(i, tenant_id, may_date(6)) for i, tenant_id in enumerate(ids)],
        )
    )
    assert sorted_rows(table.read(), "id", "tenant_id") == list(enumerate(ids))
    assert (
        sorted_rows(table.read(ids[::2]), "id", "tenant_id")
        == list(enumerate(ids))[::2]
    )


def test_failed_write_leaves_table_unchanged(items):
    with pytest.raises(PySparkException):
        items.replace(items.read().withColumn("id", raise_error("lost").cast("int")))
    assert sorted_rows(items.read()) == STORED_ROWS


def test_transaction_is_visible_only_after_publish(spark, items):
    snapshot_df = items.read()
    txn = Transaction(items)
    txn.write(make_df(spark, TABLE_SCHEMA, [(9, "a", may_date(6))]), ["a"])
    assert (
        sorted_rows(snapshot_df)
        == sorted_rows(items.read())
        == sorted_rows(read_raw_parquet(items))
        == STORED_ROWS
    )
    txn.publish()
    assert (
        sorted_rows(items.read(), "id")
        == sorted_rows(read_raw_parquet(items), "id")
        == [(3,), (9,)]
    )


def test_publish_is_atomic_when_interrupted_at_any_rename(spark, items, monkeypatch):
    monkeypatch.setattr(publish, "PATIENCE_SECONDS", -60)
    original_rename = Folder.rename
    expected_rows = STORED_ROWS
    for fail_after in count():
        rename_counter = count()

        def failing_rename(folder, *names):
            if next(rename_counter) == fail_after:
                raise OSError("the machine is lost")
            original_rename(folder, *names)

        rows = [(fail_after, "a", may_date(6)), (fail_after, "b", may_date(7))]
        txn = Transaction(items, IdempotencyKey("attempt", fail_after))
        txn.write(make_df(spark, TABLE_SCHEMA, rows), ["a", "b"])
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "rename", failing_rename)
            try:
                txn.publish()
                break
            except OSError:
                expected_rows = rows if fail_after else expected_rows
        assert sorted_rows(items.read()) == expected_rows
        assert items.includes(IdempotencyKey("attempt", fail_after)) == (fail_after > 0)
    assert fail_after > 5


def test_single_partition_write_metadata_is_independent_of_table_size(spark, lake):
    def get_metadata_bytes(table):
        files = (path for path in local_path(table).rglob("*") if path.is_file())
        return sum(path.stat().st_size for path in files if ".parquet" not in path.name)

    bytes_added = []
    for name, num_tenants in (("small", 1), ("large", 200)):
        table = lake.silver(name)
        table.replace(
            make_df(
                spark,
                TABLE_SCHEMA,
                [(1, str(i), may_date(6)) for i in range(num_tenants)],
            )
        )
        bytes_before = get_metadata_bytes(table)
        table.replace(
            make_df(spark, TABLE_SCHEMA, [(2, "0", may_date(6))]), [("0", may_date(6))]
        )
        bytes_added.append(get_metadata_bytes(table) - bytes_before)
    assert bytes_added[0] == bytes_added[1] < 2000


def test_publish_fails_after_concurrent_write(spark, items):
    stale_txn = Transaction(items)
    stale_txn.write(make_df(spark, TABLE_SCHEMA, [(9, "c", may_date(6))]))
    items.drop(["a"])
    with pytest.raises(ConcurrentWriteError):
        stale_txn.publish()
    assert sorted_rows(items.read()) == STORED_ROWS[2:]


def test_append_with_key_is_idempotent_after_compaction(spark, items):
    batch_df = make_df(spark, TABLE_SCHEMA, [(4, "b", may_date(6))])
    idempotency_key = IdempotencyKey("stream", 3)
    items.append(batch_df, idempotency_key)
    compact(items)
    assert len(items.read().inputFiles()) == 3
    items.append(batch_df, idempotency_key)
    assert sorted_rows(items.read(), "id") == [(1,), (2,), (3,), (4,)]
    assert len(items.unused_folders()) == 2


def test_single_write_splits_rows_between_table_and_quarantine(spark, lake):
    target = lake.warehouse("items")
    quarantine = lake.quarantine("items")
    df = make_df(
        spark, "id int, tenant_id string, why string", [(1, "a", None), (2, "a", "odd")]
    )
    target.replace_apart(df, col("why") == "odd", quarantine, ["why"])
    assert (sorted_rows(target.read()), sorted_rows(quarantine.read())) == (
        [(1, "a")],
        [(2, "a", "odd")],
    )
    target.replace_apart(df.filter("id = 1"), col("why") == "odd", quarantine, ["why"])
    assert (sorted_rows(target.read()), sorted_rows(quarantine.read())) == (
        [(1, "a")],
        [],
    )


def test_add_column_affects_only_selected_warehouses(spark, lake):
    table = lake.warehouse("items")
    table.replace(make_df(spark, "id int, tenant_id string", [(1, "a"), (2, "b")]))
    table.add_column(["a"], StructField("unit", STRING))
    assert sorted_rows(table.read_tenant("a")) == [(1, "a", None)]
    assert sorted_rows(table.read_tenant("b")) == [(2, "b")]
    with pytest.raises(SchemaError):
        table.add_column(["a"], StructField("code", STRING, nullable=False))


def test_prevents_path_traversal_in_table_name(lake):
    table = lake.silver("../../outside")
    assert local_path(table).resolve().is_relative_to(local_path(lake.folder).resolve())
    with pytest.raises(MissingDataError):
        table.read()
