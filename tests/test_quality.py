"""Tests for data quality reporting and schema enforcement."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tenantlake.operators import quality_history
from tenantlake.operators.conform import conform
from tenantlake.schemas import INT, STRING, TableDefinition, columns
from tests.building import make_df, may_date, timestamp_at_minute, table
from tests.comparing import in_order, sorted_rows

ORDERS_SCHEMA = "id int, status string, qty int, tenant_id string, ingestion_date date"
ORDER_ROWS = [
    (1, "O", 1, "a", may_date(1)),
    (1, "F", 2, "a", may_date(2)),
    (None, "o ", 3, "a", may_date(2)),
    (None, None, 4, "a", may_date(2)),
    (1, "O", 9, "b", may_date(1)),
]
RULES = [
    ("orders", "NOT_NULL", "id", None, "ERROR"),
    ("Orders", "UNIQUE", "ID", None, "WARNING"),
    ("orders", "UNIQUE", "id, ingestion_date", None, "ERROR"),
    ("orders", "ALLOWED_VALUES", "status", "O, F", "ERROR"),
    ("orders", "ALLOWED_VALUES", "qty", "1,2,03,4,rush", None),
]
INVALID_RULES = [
    ("orders", "RANGE", "qty", "1-4", "INFO"),
    ("orders", "NOT_NULL", "absent", None, "INFO"),
    ("orders", "NOT_NULL", None, None, "INFO"),
    ("orders", "ALLOWED_VALUES", "status", None, "INFO"),
    ("returns", "NOT_NULL", "id", None, "INFO"),
]


@pytest.fixture
def tables(spark):
    return {"orders": make_df(spark, ORDERS_SCHEMA, ORDER_ROWS)}


def test_failure_streaks_match_reference_implementation(spark):
    rng = random.Random(5)
    series_lengths = {None: 300, "id": 40, "qty": 1}
    results, expected = [], []
    for column_name, length in series_lengths.items():
        statuses = rng.choices(["FAILED", "PASSED", "ERROR"], [6, 3, 1], k=length)
        results += [
            {
                "column_name": column_name,
                "status": status,
                "failed_count": n,
                "event_time": timestamp_at_minute(n),
            }
            for n, status in enumerate(statuses)
        ]
        status_groups = groupby(range(length), statuses.__getitem__)
        streaks = [
            list(indices) for status, indices in status_groups if status == "FAILED"
        ]
        for streak_number, (first, *rest) in enumerate(streaks, start=1):
            last = first + len(rest)
            recovered_at = timestamp_at_minute(last + 1) if last + 1 < length else None
            time_range = timestamp_at_minute(first), timestamp_at_minute(last)
            expected.append(
                (
                    column_name,
                    streak_number,
                    *time_range,
                    len(rest) + 1,
                    last,
                    recovered_at,
                )
            )
    history_df = table(
        spark, "data_quality_results", rng.sample(results * 2, 2 * len(results))
    )
    streaks = quality_history.failure_streaks(history_df).drop(
        "tenant_id", "entity_name", "rule_type"
    )
    assert sorted_rows(streaks) == in_order(expected)


def test_weekly_pass_rate_window_uses_calendar_days(spark):
    outcomes = [(0, "FAILED"), (0, "FAILED"), (6, "PASSED"), (7, "PASSED")]
    results = [
        {"status": status, "event_time": timestamp_at_minute(day * 1440)}
        for day, status in outcomes
    ]
    trend_df = quality_history.pass_rate_trend(
        table(spark, "data_quality_results", results)
    )
    assert [
        rate for _, rate in sorted_rows(trend_df, "check_date", "pass_rate_7d")
    ] == [0.0, 0.5, 1.0]


def test_conform_truncates_strings_except_tenant_id(spark):
    definition = TableDefinition(
        columns(id=INT, name=STRING, tenant_id=STRING),
        required=frozenset(["id"]),
        max_lengths={"name": 2, "tenant_id": 1},
    )
    rows = [("1", "🔩é", "a"), ("2", "🔩éx", "a"), (None, "xyz", "a")]
    rows += [("x", "", "a"), ("3", "", "ab")]
    conformed_df = conform(
        make_df(spark, "id string, name string, tenant_id string", rows), definition
    )
    assert Counter(sorted_rows(conformed_df)) == Counter(
        [
            (1, "🔩é", "a", "OK", None),
            (2, "🔩é", "a", "TRUNCATED", "LENGTH:name"),
            (None, "xyz", "a", "REJECTED", "NULL:id;LENGTH:name"),
            (None, "", "a", "REJECTED", "TYPE:id"),
            (3, "", "ab", "REJECTED", "LENGTH:tenant_id"),
        ]
    )
