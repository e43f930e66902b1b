"""Tests for operational event reports against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest

from tenantlake.operators import monitoring
from tenantlake.operators.events import collapse_retries
from tenantlake.schemas import LOG_TABLE
from tests.building import timestamp_at_minute, table
from tests.comparing import in_order, sorted_rows


@pytest.fixture(scope="module")
def happened():
    """Return time-ordered events on a 10-minute grid, so many are exactly one session gap apart."""
    rng = random.Random(7)
    return [
        {
            "event_id": f"{i:03}",
            "tenant_id": rng.choice(["a", "b", "c", None]),
            "status": rng.choice(["FAILED", "SUCCESS", None]),
            "event_time": timestamp_at_minute(minute),
        }
        for i, minute in enumerate(sorted(rng.choices(range(0, 4000, 10), k=600)))
    ]


def shuffle_with_duplicates(spark, rows):
    """Build a log DataFrame from ``rows`` in reverse order, duplicating every third row."""
    return table(spark, LOG_TABLE, rows[::-1] + rows[::3])


def reference_sessionize(rows, gap):
    sessions = []
    for row in rows:
        if not sessions or row["event_time"] - sessions[-1][-1]["event_time"] > gap:
            sessions.append([])
        sessions[-1].append(row)
    return sessions


def test_collapses_consecutive_retries_within_gap(spark, happened):
    gap, expected = timedelta(minutes=60), []
    for payload in {(row["tenant_id"], row["status"]) for row in happened}:
        matching_rows = [
            row for row in happened if (row["tenant_id"], row["status"]) == payload
        ]
        expected += [
            (s[0]["event_id"], len(s), s[-1]["event_time"])
            for s in reference_sessionize(matching_rows, gap)
        ]
    collapsed_df = collapse_retries(shuffle_with_duplicates(spark, happened), gap)
    assert sorted_rows(
        collapsed_df, "event_id", "attempts", "last_event_time"
    ) == sorted(expected)


def test_incidents_sessionize_failures_per_capacity_and_recover_at_next_success(
    spark, happened
):
    capacity_by_tenant = {"a": "x", "b": "x", "c": "y"}
    expected = []
    for capacity in "xy":
        capacity_events = [
            row
            for row in happened
            if capacity_by_tenant.get(row["tenant_id"]) == capacity
        ]
        success_times = [
            row["event_time"] for row in capacity_events if row["status"] == "SUCCESS"
        ]
        for incident in reference_sessionize(
            [r for r in capacity_events if r["status"] == "FAILED"],
            timedelta(minutes=30),
        ):
            start_time, end_time = incident[0]["event_time"], incident[-1]["event_time"]
            recovered_at = min(
                (ts for ts in success_times if ts > end_time), default=None
            )
            tenant_count = len({row["tenant_id"] for row in incident})
            expected.append(
                (
                    capacity,
                    start_time,
                    end_time,
                    len(incident),
                    tenant_count,
                    0,
                    recovered_at,
                )
            )
    tenant_rows = [
        {"tenant_id": tenant_id, "capacity_id": capacity_by_tenant[tenant_id]}
        for tenant_id in capacity_by_tenant
    ]
    tenant_info_df = table(spark, "tenant_info", tenant_rows)
    incidents_df = monitoring.find_incidents(
        shuffle_with_duplicates(spark, happened), tenant_info_df
    )
    assert sorted_rows(incidents_df) == expected


def test_load_percentiles_are_exact(spark):
    rng, rows, expected = random.Random(2), [], []
    for tenant_id, count in {None: 400, "a": 20, "b": 1, "c": 0}.items():
        durations = sorted(float(rng.randrange(150)) for _ in range(count))
        percentiles = [
            durations[math.ceil(count * p / 100) - 1] if count else None
            for p in (50, 95)
        ]
        expected.append((tenant_id, "s", count + 2, *percentiles))
        rows += [
            {"tenant_id": tenant_id, "duration_seconds": d}
            for d in (*durations, -1.0, None)
        ]
    load_fields = {
        "status": "SUCCESS",
        "details": "warehouse_id: w, source: s, target: t",
    }
    events_df = shuffle_with_duplicates(
        spark,
        [{**row, **load_fields, "event_id": str(n)} for n, row in enumerate(rows)],
    )
    output_cols = (
        "tenant_id",
        "source_table",
        "loads",
        "median_seconds",
        "p95_seconds",
    )
    assert sorted_rows(
        monitoring.table_load_statistics(events_df), *output_cols
    ) == in_order(expected)


def test_failure_causes_are_normalized_and_ties_share_rank(spark):
    messages = [
        "No file 'a' after 30 s\nat 1",
        " no  FILE '' after 5 s ",
        "it's gone",
        None,
    ]
    rows = [
        {"event_id": str(n), "status": "FAILED", "message": m}
        for n, m in enumerate(messages)
    ]
    ranked_df = monitoring.rank_failure_causes(shuffle_with_duplicates(spark, rows))
    assert sorted_rows(ranked_df, "cause", "failures", "cause_rank") == [
        (None, 1, 2),
        ("it's gone", 1, 2),
        ("no file ? after # s", 2, 1),
    ]


def test_run_summary_uses_event_order_not_arrival_order(spark):
    steps = [
        ("A", "SUCCESS", 1.5),
        ("B", "FAILED", -1.0),
        ("C", "FAILED", None),
        (None, None, 2.0),
    ]
    run_fields = {"run_id": "r", "tenant_id": "a", "event_time": timestamp_at_minute(0)}
    step_cols = ("event_type", "status", "duration_seconds")
    rows = [
        {**run_fields, **dict(zip(step_cols, step)), "event_id": str(n)}
        for n, step in enumerate(steps)
    ]
    assert sorted_rows(
        monitoring.summarize_runs(shuffle_with_duplicates(spark, rows))
    ) == [
        (
            "r",
            "a",
            timestamp_at_minute(0),
            timestamp_at_minute(0),
            4,
            None,
            3.5,
            "FAILED",
            "B",
            None,
        )
    ]
