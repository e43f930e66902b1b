"""Tests for reading, auditing and repairing SCD Type 2 history, checked against brute force."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest

from tenantlake.operators import history
from tenantlake.plans.gold_load import repair_history
from tenantlake.schemas import OPEN_END_DATE
from tests.building import make_df, may_date
from tests.comparing import in_order, sorted_rows

DIMENSION_SCHEMA = (
    "id int, price int, valid_from date, valid_to date, is_active boolean"
)
DAYS = [date(2025, 12, 1) + timedelta(days=9 * i) for i in range(14)]


@pytest.fixture(scope="module")
def damaged():
    """Return history rows with gaps, overlaps, duplicates, and null, empty or reversed intervals."""
    rng = random.Random(3)
    rows = [
        (
            item_id,
            rng.randrange(3),
            rng.choice([*DAYS, None]),
            rng.choice([*DAYS, OPEN_END_DATE, None]),
            rng.random() < 0.3,
        )
        for item_id in range(80)
        for _ in range(rng.choice([1, 2, 5, 12, 30]))
    ]
    return rows + rows[:10]


def version_as_of(rows, item_id, day):
    candidates = [
        row for row in rows if row[0] == item_id and day and row[2] and row[3]
    ]
    effective_rows = [row for row in candidates if row[2] <= day < row[3]]
    return max(
        effective_rows,
        key=lambda row: (row[2], row),
        default=(item_id, None, None, None, None),
    )


@pytest.mark.parametrize("short_history", [history.SHORT_HISTORY_THRESHOLD, 2])
def test_point_in_time_join_attaches_one_version_per_fact(
    spark, damaged, short_history
):
    days = [None, date(1900, 1, 1), OPEN_END_DATE, date(2030, 1, 1), *DAYS]
    days += [day - timedelta(days=1) for day in DAYS]
    facts = [(item_id, day) for item_id in [None, 0, *range(81)] for day in days]
    joined_df = history.attach_version(
        make_df(spark, "id int, day date", facts),
        make_df(spark, DIMENSION_SCHEMA, damaged),
        ["id"],
        "day",
        short_history,
    )
    version_columns = [
        f"version.{name}" for name in ("price", "valid_from", "valid_to")
    ]
    actual = sorted_rows(joined_df, "day", "id", *version_columns)
    assert actual == in_order(
        (day, *version_as_of(damaged, item_id, day)[:4]) for item_id, day in facts
    )


def test_reads_dimension_as_of_given_dates(spark, damaged):
    versions = [
        (day, *version_as_of(damaged, item_id, day))
        for item_id in range(80)
        for day in DAYS[3:6]
    ]
    actual = sorted_rows(
        history.get_versions_as_of(
            make_df(spark, DIMENSION_SCHEMA, damaged), ["id"], DAYS[3:6]
        )
    )
    assert actual == in_order(row for row in versions if row[3])


def test_audit_counts_match_brute_force(spark, damaged):
    expected = []
    for item_id in range(80):
        rows = [row[2:] for row in damaged if row[0] == item_id]
        intervals = sorted(
            (start, end) for start, end, _ in rows if start and end and start < end
        )
        boundaries = [
            (intervals[n][0], max(end for _, end in intervals[:n]))
            for n in range(1, len(intervals))
        ]
        violation_counts = (
            sum(not start or not end or end < start for start, end, _ in rows),
            sum(is_active != (end == OPEN_END_DATE) for _, end, is_active in rows),
            sum(start > max_prior_end for start, max_prior_end in boundaries),
            sum(start < max_prior_end for start, max_prior_end in boundaries),
        )
        active_count = sum(is_active for *_, is_active in rows)
        if active_count != 1 or any(violation_counts):
            expected.append((item_id, len(rows), active_count, *violation_counts))
    assert (
        sorted_rows(
            history.audit_history(make_df(spark, DIMENSION_SCHEMA, damaged), ["id"])
        )
        == expected
    )


def test_repaired_history_passes_audit_without_data_loss(spark, lake, damaged):
    key_columns = ["tenant_id", "id"]
    dimension_table = lake.dimension("items")
    dimension_table.replace(
        make_df(
            spark,
            f"tenant_id string, {DIMENSION_SCHEMA}",
            [("a", *row) for row in damaged],
        )
    )
    repair_history(lake, "items", key_columns, ["price"])
    repaired = sorted_rows(
        dimension_table.read(), "id", "valid_from", "price", "valid_to"
    )
    assert sorted_rows(history.audit_history(dimension_table.read(), key_columns)) == []
    assert all(old[2] != new[2] for old, new in pairwise(repaired) if old[0] == new[0])

    repair_history(lake, "items", key_columns, ["price"])
    assert (
        sorted_rows(dimension_table.read(), "id", "valid_from", "price", "valid_to")
        == repaired
    )
    quarantined = sorted_rows(lake.quarantine("items_repair").read(), "copies")
    assert len(repaired) + sum(copies for (copies,) in quarantined) == len(damaged)


def test_price_changes_skip_versions_with_unchanged_price(spark):
    prices = {1: 0, 3: 0, 6: 4, 7: 4, 10: 2}
    rows = [
        (1, price, may_date(day), OPEN_END_DATE, False) for day, price in prices.items()
    ]
    dimension_df = make_df(
        spark, DIMENSION_SCHEMA, [*rows, (1, 9, may_date(8), may_date(8), False)]
    )
    assert sorted_rows(history.get_price_changes(dimension_df, ["id"], "price")) == [
        (1, may_date(6), 0, 4, None, 5),
        (1, may_date(10), 4, 2, 0.5, 4),
    ]
