"""Tests for CSV parsing, validation, type inference, header drift and reconciliation."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime

from tenantlake import schemas
from tenantlake.operators.deliveries import reconcile_slices
from tenantlake.operators.records import (
    CsvRecords,
    validate_records,
    header_drift,
    infer_types,
    parse_records,
)
from tenantlake.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    columns,
)
from tests.building import make_df, lines_table, may_date
from tests.comparing import in_order, sorted_rows

ITEMS_FILE_KEY = ("a", "20260506", "items")


def make_single_file_lines(spark, *lines):
    return CsvRecords.of_table(lines_table(spark, {ITEMS_FILE_KEY: lines}))


def test_parse_records_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    values = ["".join(rng.choices('a", \\é', k=rng.randrange(4))) for _ in range(500)]
    rows = [rng.choices(values, k=3) for _ in values]
    buffer = io.StringIO()
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
    lines = make_single_file_lines(spark, "x,y,z", *buffer.getvalue().splitlines())
    parsed_df = parse_records(lines, columns(x=STRING, y=STRING, z=STRING))
    assert sorted_rows(parsed_df, *"xyz") == in_order(
        tuple(value or None for value in row) for row in rows
    )


def test_each_type_accepts_only_one_format(spark):
    valid_by_type = {
        INT: {"-007": -7, "2147483647": 2**31 - 1},
        BIGINT: {"-007": -7, "2147483647": 2**31 - 1, "2147483648": 2**31},
        DOUBLE: {
            "-007": -7.0,
            "2147483647": 2.0**31 - 1,
            "2147483648": 2.0**31,
            "1.50": 1.5,
        },
        BOOLEAN: {"true": True},
        DATE: {"2024-02-29": date(2024, 2, 29)},
        TIMESTAMP: {"2026-05-06 23:59:59": datetime(2026, 5, 6, 23, 59, 59)},
    }
    invalid_values = [
        "+1",
        " 1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "١",
        "TRUE",
        "2026-02-29",
        "2026-5-6",
    ]
    invalid_values += [
        "2026-05-06T01:02:03",
        "2026-05-06 24:00:00",
        "2026-05-06 01:02:03.5",
    ]
    raw_values = {text for cases in valid_by_type.values() for text in cases} | set(
        invalid_values
    )
    schema = columns(
        text=STRING, **{f"c{n}": data_type for n, data_type in enumerate(valid_by_type)}
    )
    lines = make_single_file_lines(
        spark, ",".join(schema.names), *(",".join([text] * 7) for text in raw_values)
    )
    expected = [
        (text, *(cases.get(text) for cases in valid_by_type.values()))
        for text in raw_values
    ]
    assert sorted_rows(parse_records(lines, schema), *schema.names) == in_order(
        expected
    )


def test_columns_resolve_to_first_case_insensitive_header_match(spark):
    lines = make_single_file_lines(
        spark, "NAME,tenant_id,Id,id", "x,other,1,2,surplus", "y"
    )
    parsed_df = parse_records(lines, columns(id=INT, name=STRING, absent=INT))
    assert sorted_rows(parsed_df) == [
        (None, "y", None, "a", may_date(6)),
        (1, "x", None, "a", may_date(6)),
    ]


def test_validation_reports_first_reason_and_leftmost_invalid_column(spark):
    files = {
        ("a", "20260506", "bronze_orders"): [
            "QTY,note,order_id",
            '1,"a,b",',
            "x,,y",
            "1,,y",
            "1,",
        ],
        ("a", "20260506", "bronze_stores"): ["qty,store_id", "x,1", "1,z"],
        ("a", "20260231", "bronze_orders"): ["qty", "x,y"],
    }
    validated_df = validate_records(
        CsvRecords.of_table(lines_table(spark, files)), schemas.SOURCE_COLUMNS
    )
    assert sorted_rows(validated_df, "csv_line", "reason", "bad_column") == [
        ("1,", "FIELD_COUNT", None),
        ('1,"a,b",', None, None),
        ("1,,y", "BAD_VALUE", "order_id"),
        ("1,z", "BAD_VALUE", "store_id"),
        ("x,,y", "BAD_VALUE", "qty"),
        ("x,1", None, None),
        ("x,y", "BAD_FOLDER_DATE", None),
    ]


def test_infers_narrowest_type_that_fits_all_values(spark):
    lines = make_single_file_lines(
        spark,
        "code,big,price,flag,at,mixed,none",
        "-01,1,0.5,true,2026-05-06 01:02:03,2026-05-06",
        "2,2147483648,99999999999999999999,,,01",
    )
    assert sorted_rows(infer_types(lines).drop(*schemas.FILE_KEY)) == [
        ("at", "timestamp", 1, False),
        ("big", "bigint", 2, False),
        ("code", "int", 2, True),
        ("flag", "boolean", 1, False),
        ("mixed", "string", 2, False),
        ("none", "string", 0, False),
        ("price", "double", 2, False),
    ]


def test_header_drift_reports_each_difference_from_expected_schema(spark):
    files = {
        ITEMS_FILE_KEY: ["B,a,tenant_id,,extra,d,b"],
        ("b", "1", "items"): ["a,b,c,d"],
    }
    expected_schemas = {"items": columns(**dict.fromkeys("abcd", INT))}
    assert sorted_rows(
        header_drift(lines_table(spark, files), expected_schemas),
        "column_name",
        "drift",
    ) == [
        ("a", "MOVED"),
        ("b", "CASE"),
        ("b", "MOVED"),
        ("c", "MISSING"),
        ("extra", "EXTRA"),
        ("tenant_id", "RESERVED"),
    ]


def test_reconciliation_compares_distinct_typed_rows(spark):
    records_by_day = {
        "20260505": ["1.0", "1.00", "x"],
        "20260506": ["2"],
        "20260507": [],
        "bad": ["3"],
    }
    files = {
        ("a", day, "items"): ["price", *records]
        for day, records in records_by_day.items()
    }
    silver_rows = [
        (1.0, "a", may_date(5)),
        (None, "a", may_date(5)),
        (4.0, "a", may_date(7)),
        (2.0, "b", may_date(6)),
    ]
    silver_df = make_df(
        spark, "price double, tenant_id string, ingestion_date date", silver_rows
    )
    lines = CsvRecords.of_table(lines_table(spark, files))
    assert sorted_rows(reconcile_slices(lines, silver_df, columns(price=DOUBLE))) == [
        ("a", may_date(5), 2, 0, 0, "IN_SYNC"),
        ("a", may_date(6), 0, 1, 0, "NEW_SLICE"),
        ("a", may_date(7), 0, 0, 1, "RELOAD"),
    ]
