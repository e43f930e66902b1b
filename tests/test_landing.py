"""Tests for the landing zone: lossless round trips and precedence of the latest delivery."""

from __future__ import annotations

from pyspark.sql.functions import lit, spark_partition_id

from tenantlake.operators.records import parse_records
from tenantlake.schemas import FILE_KEY, INT, columns
from tests.building import (
    write_landing_file,
    lines_table,
    local_path,
    override_settings,
)
from tests.comparing import in_order, sorted_rows

ITEMS_FILE_KEY = ("a", "20260506", "items")

# Synthetic records that cover quoting, whitespace, control characters and Unicode.
EDGE_CASE_LINES = [
    "id,name",
    " 1, x ",
    '2,"two\nlines"',
    "\t",
    "3,\x1f",
    "\x1e%41",
    "#4",
    "5,\\",
    "é🔩+%20",
]


def read_landing_records(lake):
    return sorted_rows(
        lake.landing.read(lake.landing.files()).joined(), *FILE_KEY, "csv_line"
    )


def test_records_and_file_keys_round_trip_exactly(spark, lake):
    file_keys = [
        ITEMS_FILE_KEY,
        ("007", "2026-05-06", "a.b"),
        ("o'v l/ü+%[1]", "", "../x"),
        ("", "1", "_y"),
    ]
    lake.landing.land(
        lines_table(
            spark, {key: ["id,name", *EDGE_CASE_LINES, "", "  "] for key in file_keys}
        )
    )
    assert read_landing_records(lake) == in_order(
        (*key, line) for key in file_keys for line in EDGE_CASE_LINES
    )


def test_control_characters_are_stored_unescaped(spark, lake):
    lake.landing.land(
        lines_table(spark, {ITEMS_FILE_KEY: ["id,name", "1,\x07\x0b\x1b"]})
    )
    (part_file,) = local_path(lake.landing.folder).rglob("part-*.txt")
    assert part_file.read_bytes() == b"id,name\n1,\x07\x0b\x1b\n"
    assert read_landing_records(lake) == [(*ITEMS_FILE_KEY, "1,\x07\x0b\x1b")]


def test_lists_only_directories_with_new_deliveries(spark, lake):
    edge_case_tenants = ["o'v,l{x}", "a/b", ""]
    lines_df = lines_table(
        spark, {(tenant, "1", "x"): ["id"] for tenant in edge_case_tenants}
    )
    (receipt,) = lake.landing.store(lines_df, lit(0))
    lake.landing.confirm(receipt)
    for tenant_id in ("o'v,l{x}", "elsewhere"):
        write_landing_file(lake, tenant_id, "1", "y", "id\n")
    listed_keys = [file.names for file in lake.landing.files_beside([receipt])]
    assert listed_keys == sorted(
        [
            *((tenant, "1", "x") for tenant in edge_case_tenants),
            (edge_case_tenants[0], "1", "y"),
        ]
    )


def test_large_file_is_split_into_parts_with_headers(spark, lake):
    records = [f"{i},name" for i in range(200)]
    lake.landing.land(
        lines_table(spark, {ITEMS_FILE_KEY: ["id,name", *records]}), part_bytes=400
    )
    part_files = list(local_path(lake.landing.folder).rglob("part-*.txt"))
    assert len(part_files) > 2
    assert all(
        part_file.read_text().startswith("id,name\n") for part_file in part_files
    )
    assert read_landing_records(lake) == in_order(
        (*ITEMS_FILE_KEY, line) for line in records
    )


def test_large_file_with_single_header_is_read_in_multiple_partitions(spark, lake):
    write_landing_file(
        lake, *ITEMS_FILE_KEY, "name,id\n" + "".join(f"x,{i}\n" for i in range(2000))
    )
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        parsed_df = parse_records(
            lake.landing.read(lake.landing.files()), columns(id=INT)
        )
        rows = sorted_rows(parsed_df.select("id", spark_partition_id()))
    assert [record_id for record_id, _ in rows] == list(range(2000))
    assert len({partition_id for _, partition_id in rows}) > 4


def test_latest_file_version_replaces_earlier_versions(spark, lake):
    write_landing_file(lake, *ITEMS_FILE_KEY, "id\n1\n")
    lake.landing.land(lines_table(spark, {ITEMS_FILE_KEY: ["id", "2", "2"]}))
    assert read_landing_records(lake) == [(*ITEMS_FILE_KEY, "2")] * 2
    write_landing_file(lake, *ITEMS_FILE_KEY, "id\n3\n")
    assert read_landing_records(lake) == [(*ITEMS_FILE_KEY, "3")]


def test_delivery_is_not_visible_until_confirmed(spark, lake):
    (receipt,) = lake.landing.store(
        lines_table(spark, {ITEMS_FILE_KEY: ["id", "1"]}), lit(0)
    )
    assert read_landing_records(lake) == []
    lake.landing.confirm(receipt)
    assert [file.names for file in lake.landing.files()] == [ITEMS_FILE_KEY]


def test_withdrawn_tenants_are_excluded_from_file_listing(lake):
    write_landing_file(lake, *ITEMS_FILE_KEY, "id\n1\n")
    write_landing_file(lake, "A", *ITEMS_FILE_KEY[1:], "id\n2\n")
    assert lake.landing.withdraw(["a"]) == [lake.landing.folder / "tenant_id=a"]
    assert [file.tenant_id for file in lake.landing.files()] == ["A"]
