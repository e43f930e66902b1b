"""Reports on stored data quality results. Duplicate results are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_date,
    when,
)

from tenantlake.operators.events import (
    SCD_APPLY,
    SILVER_TO_GOLD,
    deduplicate_events,
    has_succeeded,
)
from tenantlake.operators.keyed import join_per_key
from tenantlake.operators.ordered import running_total

SERIES_KEY = ("tenant_id", "entity_name", "rule_type", "column_name")


def promotion_gate(
    results: DataFrame, severity: str = "ERROR", max_failed: int = 0
) -> DataFrame:
    """Determine whether each run may promote each entity.

    A rule of ``severity`` blocks promotion if it errored or had more than ``max_failed`` failures.
    """
    entity_key = ["tenant_id", "entity_name"]
    matches_severity = col("severity").eqNullSafe(severity)
    failed_count = col("failed_count")
    is_blocking = matches_severity & (
        (failed_count > max_failed) | (col("status") == "ERROR")
    )
    runs = (
        results.distinct()
        .groupBy("run_id", *entity_key)
        .agg(
            count("*").alias("checks"),
            count_if(is_blocking).alias("blocking_checks"),
            count_if(~matches_severity & (failed_count > 0)).alias("other_failures"),
            (count_if(is_blocking) == 0).alias("allowed"),
            F.max("event_time").alias("checked_at"),
        )
    )
    latest = runs.groupBy(*entity_key).agg(
        F.max(struct("checked_at", "run_id")).alias("_latest")
    )
    is_latest = col("run_id") == col("_latest.run_id")
    return join_per_key(runs, latest, entity_key).select(
        *runs.columns, is_latest.alias("is_latest")
    )


def pass_rate_trend(results: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day pass rates per tenant and severity."""
    daily_stats = (
        results.distinct()
        .groupBy(
            "tenant_id", "severity", col("event_time").cast("date").alias("check_date")
        )
        .agg(
            count_distinct("run_id").alias("runs"),
            count("*").alias("checks"),
            count_if(col("status") == "PASSED").alias("passed"),
            F.sum("failed_count").alias("failed_total"),
        )
    )
    date_window = Window.partitionBy("tenant_id", "severity").orderBy(
        unix_date("check_date")
    )
    window_7d = date_window.rangeBetween(-6, 0)
    return daily_stats.withColumns(
        {
            "pass_rate": col("passed") / col("checks"),
            "pass_rate_7d": F.sum("passed").over(window_7d)
            / F.sum("checks").over(window_7d),
        }
    )


def failure_streaks(results: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per tenant and rule, with their recovery times.

    This is a gaps-and-islands problem: a streak's failures and the result that ends it are preceded
    by the same number of non-failures, so one running count and one aggregation are enough.
    """
    is_failed = col("status") == "FAILED"
    event_time = col("event_time")
    recovery_flag = (~is_failed).cast("int")
    order_by = [
        "event_time",
        *(c for c in results.columns if c not in (*SERIES_KEY, "event_time")),
    ]
    streaks = (
        running_total(
            results.distinct(), SERIES_KEY, order_by, recovery_flag, "_recoveries"
        )
        .groupBy(*SERIES_KEY, (col("_recoveries") - recovery_flag).alias("_streak"))
        .agg(
            F.min(event_time).alias("started_at"),
            F.max(when(is_failed, event_time)).alias("last_failed_at"),
            count_if(is_failed).alias("failed_checks"),
            F.max(when(is_failed, col("failed_count"))).alias("peak_failed_count"),
            F.max(when(~is_failed, event_time)).alias("recovered_at"),
        )
        .filter(col("failed_checks") > 0)
    )
    numbered = running_total(streaks, SERIES_KEY, ["_streak"], lit(1), "streak_no")
    return numbered.select(
        *SERIES_KEY, "streak_no", *streaks.drop(*SERIES_KEY, "_streak").columns
    )


def ignored_failures(results: DataFrame, events: DataFrame) -> DataFrame:
    """Find runs that loaded gold after an ERROR-severity rule had failed."""
    run_key = ["run_id", "tenant_id"]
    blocked_runs = (
        results.filter((col("severity") == "ERROR") & (col("status") == "FAILED"))
        .dropna(subset=run_key)
        .distinct()
        .groupBy(*run_key)
        .agg(
            count("*").alias("blocking_checks"),
            F.sum("failed_count").alias("failed_total"),
            F.min("event_time").alias("first_failed_at"),
        )
    )
    loads = events.filter(
        col("event_type").isin(SILVER_TO_GOLD, SCD_APPLY) & has_succeeded()
    )
    return (
        join_per_key(
            deduplicate_events(loads, *run_key, "event_time"),
            blocked_runs,
            run_key,
            "inner",
        )
        .filter(col("event_time") > col("first_failed_at"))
        .groupBy(*blocked_runs.columns)
        .agg(
            count("*").alias("gold_loads"), F.max("event_time").alias("last_loaded_at")
        )
    )
