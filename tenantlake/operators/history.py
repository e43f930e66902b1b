"""Query, audit and repair the history of an SCD Type 2 dimension.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Rows are reduced to
one per key and start date, or interval, before any window function runs. Window size is therefore
bounded by the distinct dates, however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    month,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from tenantlake.functions.columns import any_of, is_true
from tenantlake.functions.text import differs
from tenantlake.operators.keyed import latest_per_key, join_per_key, union_all
from tenantlake.schemas import OPEN_END_DATE
from tenantlake.session import materialize

SHORT_HISTORY_THRESHOLD = 64


def get_versions_as_of(
    dimension: DataFrame, key: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Return each key's version as of each of ``dates``, resolving overlaps by latest ``valid_from``."""
    as_of_date = col("as_of_date")
    valid_versions = dimension.select(
        explode(lit(sorted(set(dates))).cast("array<date>")).alias("as_of_date"), "*"
    ).filter((col("valid_from") <= as_of_date) & (as_of_date < col("valid_to")))
    return latest_per_key(valid_versions, ["as_of_date", *key], ["valid_from"])


def build_timeline(dimension: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's ``[since, until)`` intervals with the ``version`` valid in each.

    Intervals never overlap, even if the history is inconsistent: when several versions cover a date,
    the one with the latest start is used, with ties broken by the greatest remaining column values.
    """
    start = col("valid_from")
    end = col("valid_to")
    version = col("version")
    sort_columns = dict.fromkeys(
        ["valid_from", *(name for name in dimension.columns if name not in key)]
    )
    by_start = Window.partitionBy(*key).orderBy(unix_date(start))
    by_start_desc = Window.partitionBy(*key).orderBy(unix_date(start).desc())
    preceding = (Window.unboundedPreceding, -1)
    intervals = (
        dimension.filter(_has_valid_interval())
        .groupBy(*key, start, end)
        .agg(F.max(struct(*sort_columns)).alias("version"))
        .withColumns(
            {
                "_next_start": F.min(start).over(
                    by_start_desc.rangeBetween(*preceding)
                ),
                "_reach": F.max(end).over(Window.partitionBy(*key, start)),
                "_older_reach": F.max(end).over(by_start.rangeBetween(*preceding)),
            }
        )
    )
    # An older version applies again only where all versions with a later start end before it does.
    # A consistent history has no such gaps, and an inconsistent one has at most one per day.
    ends_early = (end < col("_older_reach")) & (
        end < coalesce("_next_start", "_older_reach")
    )
    gaps = intervals.filter((end == col("_reach")) & ends_early)
    older = col("_older")
    overlapping = intervals.filter(end > col("_next_start")).select(
        *key, version.alias("_older")
    )
    resumed = join_per_key(
        gaps, overlapping, key, "inner", (older < version) & (older.valid_to > end)
    )
    period_columns = [*key, start, "_next_start"]
    candidates = intervals.select(*period_columns, end, version).union(
        resumed.select(*period_columns, older.valid_to, older)
    )
    precedence_window = (
        Window.partitionBy(*key, start).orderBy(desc("version")).rowsBetween(*preceding)
    )
    return candidates.select(
        *key,
        greatest(start, F.max(end).over(precedence_window)).alias("since"),
        least(end, "_next_start").alias("until"),
        "version",
    ).filter(col("since") < col("until"))


def attach_version(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    date_column: str,
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add a ``version`` struct to each fact: the dimension row valid as of ``date_column``, or null.

    Facts are joined once to the output of :func:`build_timeline`, so the join never fans out. Keys
    with more than ``short_history_threshold`` intervals are also joined on month, which limits the
    number of intervals each fact is compared with.
    """
    since = col("since")
    until = col("until")
    fact_date = col(date_column)
    key_window = Window.partitionBy(*key)
    bounds = [
        F.min(since).over(key_window).alias("first"),
        F.max(since).over(key_window).alias("last"),
    ]
    span = when(count("*").over(key_window) > short_history_threshold, struct(*bounds))
    timeline = materialize(
        build_timeline(dimension, key).withColumn("_span", span), "timeline"
    )
    spans = timeline.filter(since == col("_span.first")).select(*key, "_span")

    def to_month_bin(date_value: Column) -> Column:
        """Return the month index of ``date_value`` clamped to the key's span, or 0 without a span."""
        clamped = least(greatest(date_value, "_span.first"), "_span.last")
        return when(col("_span").isNull(), 0).otherwise(
            year(clamped) * 12 + month(clamped)
        )

    months = explode(sequence(to_month_bin(since), to_month_bin(date_sub(until, 1))))
    binned_timeline = timeline.withColumn("_month", months).drop("_span")
    binned_facts = (
        join_per_key(facts, spans, key)
        .withColumn("_month", to_month_bin(fact_date))
        .drop("_span")
    )
    joined = join_per_key(
        binned_facts,
        binned_timeline,
        [*key, "_month"],
        also=(since <= fact_date) & (fact_date < until),
    )
    return joined.select(*facts.columns, "version")


def audit_history(dimension: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys without exactly one active row, or with invalid intervals or flags, gaps or overlaps."""
    start = col("valid_from")
    end = col("valid_to")
    is_active = is_true("is_active")
    start_stats = dimension.groupBy(*key, start).agg(
        count("*").alias("versions"),
        count_if(is_active).alias("active_rows"),
        count_if(start.isNull() | end.isNull() | (end < start)).alias("bad_intervals"),
        count_if(is_active != end.eqNullSafe(OPEN_END_DATE)).alias("flag_mismatches"),
        count_if(_has_valid_interval()).alias("_intervals"),
        F.max(when(_has_valid_interval(), end)).alias("_reach"),
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = F.max("_reach").over(preceding_window)
    interval_count = col("_intervals")

    def flag_first_interval(condition: Column) -> Column:
        return when((interval_count > 0) & condition, 1).otherwise(0)

    # When intervals share a start date, all but the first count as overlaps.
    same_day_overlaps = greatest(interval_count - 1, lit(0))
    audited = start_stats.withColumns(
        {
            "gap_count": flag_first_interval(start > covered_until),
            "overlap_count": flag_first_interval(start < covered_until)
            + same_day_overlaps,
        }
    )
    violation_columns = [
        "bad_intervals",
        "flag_mismatches",
        "gap_count",
        "overlap_count",
    ]
    totals = audited.groupBy(*key).agg(
        *(
            F.sum(name).alias(name)
            for name in ["versions", "active_rows", *violation_columns]
        )
    )
    return totals.filter(
        (col("active_rows") != 1) | any_of(col(name) > 0 for name in violation_columns)
    )


def deduplicate_versions(
    dimension: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep one version per key and start date, dropping those with no change in ``tracked_columns``."""
    versions = latest_per_key(
        dimension.filter(_has_valid_start()), [*key, "valid_from"], ["valid_to"]
    )
    values = struct(*tracked_columns)
    has_changed = differs(
        values, lag(values).over(Window.partitionBy(*key).orderBy("valid_from"))
    )
    return (
        versions.withColumn("_changes", has_changed).filter("_changes").drop("_changes")
    )


def close_gaps(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """End each version from :func:`deduplicate_versions` where the next starts, leaving the last active."""
    next_start = lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))
    return versions.withColumns(
        {
            "valid_to": coalesce(next_start, lit(OPEN_END_DATE)),
            "is_active": next_start.isNull(),
        }
    )


def get_removed_rows(dimension: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`deduplicate_versions`, with a ``copies`` count and a reason."""
    signed_rows = [
        dimension.withColumn("copies", lit(1)),
        versions.withColumn("copies", lit(-1)),
    ]
    return (
        union_all(signed_rows)
        .groupBy(*dimension.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn(
            "reason", when(_has_valid_start(), "REDUNDANT").otherwise("NO_START")
        )
    )


def get_price_changes(
    dimension: DataFrame, key: Sequence[str], price_column: str
) -> DataFrame:
    """Return each change in ``price_column``, with its ratio and the days the old price was in effect."""
    by_start = Window.partitionBy(*key).orderBy("valid_from")
    old_price = col("old_price")
    new_price = col(price_column)
    version_key = [*key, "valid_from"]
    return (
        latest_per_key(
            dimension.filter(_has_valid_interval()),
            version_key,
            wanted=[*version_key, price_column],
        )
        .withColumns(
            {
                "old_price": lag(new_price).over(by_start),
                "_place": row_number().over(by_start),
            }
        )
        .filter((col("_place") == 1) | differs(old_price, new_price))
        .withColumn(
            "days_held", datediff("valid_from", lag("valid_from").over(by_start))
        )
        .filter(col("_place") > 1)
        .select(
            *key,
            col("valid_from").alias("changed_on"),
            old_price,
            new_price.alias("new_price"),
            try_divide(new_price, old_price).alias("price_ratio"),
            "days_held",
        )
    )


def _has_valid_interval() -> Column:
    return col("valid_from") < col("valid_to")


def _has_valid_start() -> Column:
    return col("valid_from") != lit(OPEN_END_DATE)
