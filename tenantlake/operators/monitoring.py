"""Service-level, run and failure reports over the operational events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    lower,
    max_by,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from tenantlake.functions.columns import first_matching_label, timestamp_ntz_lit
from tenantlake.operators.events import (
    PROVISIONING_SUCCESS,
    SCD_APPLY,
    deduplicate_events,
    has_failed,
    has_succeeded,
)
from tenantlake.operators.keyed import join_per_key
from tenantlake.operators.ordered import (
    sessionize_buckets,
    exact_percentiles,
    with_time_bucket,
)

_LOAD_DETAILS_PATTERN = r"\Awarehouse_id: [^,]+, source: ([^,]+), target: ([^,]+)\z"


def daily_service_levels(events_df: DataFrame) -> DataFrame:
    """Aggregate events, runs, failures and step durations per tenant and day."""
    failed_events = col("failed_events")
    run_id = col("run_id")
    run_stats_df = (
        deduplicate_events(
            events_df, "tenant_id", "run_id", "status", "duration_seconds", "event_time"
        )
        .groupBy("tenant_id", col("event_time").cast("date").alias("log_date"), run_id)
        .agg(
            count("*").alias("event_count"),
            count_if(has_failed()).alias("failed_events"),
            F.sum(_duration()).alias("total_seconds"),
            F.max(_duration()).alias("max_seconds"),
        )
    )
    return run_stats_df.groupBy("tenant_id", "log_date").agg(
        F.sum("event_count").alias("event_count"),
        F.sum(failed_events).alias("failed_events"),
        (F.sum(failed_events) / F.sum("event_count")).alias("failure_rate"),
        count(run_id).alias("runs"),
        count(when(failed_events > 0, run_id)).alias("failed_runs"),
        F.sum("total_seconds").alias("total_seconds"),
        F.max("max_seconds").alias("max_seconds"),
    )


def summarize_runs(events_df: DataFrame) -> DataFrame:
    """Summarize the timing, last event, outcome and first failure per run and tenant."""
    run_keys = ["run_id", "tenant_id"]
    is_completion = has_succeeded() & col("event_type").isin(
        SCD_APPLY, PROVISIONING_SUCCESS
    )
    last_event = F.max(struct("event_time", "event_id", "event_type"))
    event_struct = struct("event_time", "event_id", "event_type", "message")
    first_failure = F.min(when(has_failed(), event_struct))
    outcome = first_matching_label(
        {"FAILED": first_failure.isNotNull(), "COMPLETE": bool_or(is_completion)},
        "INCOMPLETE",
    )
    run_events_df = events_df.dropna(subset=run_keys).withColumn(
        "message", when(has_failed(), col("message"))
    )
    required_columns = [
        "event_type",
        "status",
        "message",
        "duration_seconds",
        "event_time",
    ]
    return (
        deduplicate_events(run_events_df, *run_keys, *required_columns)
        .groupBy(*run_keys)
        .agg(
            F.min("event_time").alias("first_event_at"),
            last_event.event_time.alias("last_event_at"),
            count("*").alias("event_count"),
            last_event.event_type.alias("last_event_type"),
            coalesce(F.sum(_duration()), lit(0.0)).alias("work_seconds"),
            outcome.alias("outcome"),
            first_failure.event_type.alias("failed_event_type"),
            first_failure.message.alias("failed_message"),
        )
    )


def table_load_statistics(events_df: DataFrame) -> DataFrame:
    """Compute loads, failures and exact duration percentiles per tenant, step, source and target."""
    group_keys = ["tenant_id", "event_type", "source_table", "target_table"]
    parsed_df = events_df.filter(
        col("details").rlike(_LOAD_DETAILS_PATTERN)
    ).withColumns(
        {
            "source_table": regexp_extract("details", _LOAD_DETAILS_PATTERN, 1),
            "target_table": regexp_extract("details", _LOAD_DETAILS_PATTERN, 2),
            "seconds": when(has_succeeded(), _duration()),
        }
    )
    loads_df = deduplicate_events(
        parsed_df, *group_keys, "status", "seconds", "event_time"
    )
    counts_df = loads_df.groupBy(*group_keys).agg(
        count("*").alias("loads"),
        count_if(has_failed()).alias("failures"),
        F.max(when(has_succeeded(), col("event_time"))).alias("last_success_at"),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    return join_per_key(
        counts_df,
        exact_percentiles(loads_df, group_keys, "seconds", percentiles),
        group_keys,
    )


def normalize_failure_message(message: Column) -> Column:
    """Take a message's first line, mask quoted text and digits, and normalize case and spacing."""
    masked_line = regexp_replace(substring_index(message, "\n", 1), "'[^']*'", "?")
    return trim(
        regexp_replace(lower(regexp_replace(masked_line, "[0-9]+", "#")), " +", " ")
    )


def rank_failure_causes(events_df: DataFrame) -> DataFrame:
    """Rank failure causes by frequency within each event type."""
    failures_df = events_df.filter(has_failed()).withColumn(
        "cause", normalize_failure_message(col("message"))
    )
    causes_df = (
        deduplicate_events(
            failures_df, "event_type", "cause", "tenant_id", "event_time"
        )
        .groupBy("event_type", "cause")
        .agg(
            count("*").alias("failures"),
            count_distinct("tenant_id").alias("tenants"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    # Rank only distinct counts to keep the window small: n failures yield fewer than sqrt(2n).
    rank_window = Window.partitionBy("event_type").orderBy(desc("failures"))
    higher_ranked_count = F.sum("count").over(rank_window) - col("count")
    ranks_df = (
        causes_df.groupBy("event_type", "failures")
        .count()
        .select("event_type", "failures", (higher_ranked_count + 1).alias("cause_rank"))
    )
    return join_per_key(causes_df, ranks_df, ["event_type", "failures"])


def find_incidents(
    events_df: DataFrame,
    tenant_info_df: DataFrame,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each capacity's failures into incidents, with their impact and next success."""
    bucket_keys = ["capacity_id", "slot"]
    event_time = col("event_time")
    capacities_df = tenant_info_df.select("tenant_id", "capacity_id").dropna()
    capacity_events_df = events_df.join(capacities_df, "tenant_id")
    failures_df = deduplicate_events(
        capacity_events_df.filter(has_failed()),
        "capacity_id",
        "tenant_id",
        "run_id",
        "event_time",
    )
    failure_buckets_df = sessionize_buckets(
        failures_df, ["capacity_id"], "event_time", gap
    )

    successes_df = with_time_bucket(
        capacity_events_df.filter(has_succeeded()), "event_time", gap
    )
    success_buckets_df = (
        join_per_key(
            successes_df.select(*bucket_keys, event_time),
            failure_buckets_df,
            bucket_keys,
        )
        .groupBy(*bucket_keys)
        .agg(
            F.min(event_time).alias("first_success"),
            F.min(when(event_time > col("last_at"), event_time)).alias(
                "success_after_failures"
            ),
        )
    )
    desc_window = Window.partitionBy("capacity_id").orderBy(desc("slot"))
    next_bucket_success = F.min("first_success").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = failure_buckets_df.join(
        success_buckets_df, bucket_keys, "full"
    ).select(
        *bucket_keys,
        "burst_start",
        coalesce("success_after_failures", next_bucket_success).alias("next_success"),
    )
    return (
        join_per_key(
            with_time_bucket(failures_df, "event_time", gap),
            buckets_df,
            bucket_keys,
            "inner",
        )
        .groupBy("capacity_id", col("burst_start").alias("started_at"))
        .agg(
            F.max(event_time).alias("last_failure_at"),
            count("*").alias("failures"),
            count_distinct("tenant_id").alias("tenants"),
            count_distinct("run_id").alias("runs"),
            max_by("next_success", "slot").alias("recovered_at"),
        )
    )


def tenant_health(
    tenant_info_df: DataFrame,
    orders_df: DataFrame,
    products_df: DataFrame,
    dimension_df: DataFrame,
    events_df: DataFrame,
    dq_results_df: DataFrame,
    recent_from: datetime,
) -> DataFrame:
    """Report layer freshness, recent failures and the last data quality run per active tenant."""
    layers = {
        "orders_date": orders_df,
        "products_date": products_df,
        "gold_date": dimension_df,
    }
    is_successful_merge = has_succeeded() & (col("event_type") == SCD_APPLY)
    is_recent_failure = has_failed() & (
        col("event_time") >= timestamp_ntz_lit(recent_from)
    )
    activity_df = (
        events_df.filter(is_successful_merge | is_recent_failure)
        .groupBy("tenant_id")
        .agg(
            F.max(when(is_successful_merge, col("event_time"))).alias("last_merge_at"),
            count_distinct(when(is_recent_failure, col("event_id"))).alias(
                "recent_failures"
            ),
        )
    )
    failed_result = when(col("status") == "FAILED", struct(*dq_results_df.columns))
    last_dq_run = F.max(struct("checked_at", "run_id", "failures"))
    dq_summary_df = (
        dq_results_df.groupBy("tenant_id", "run_id")
        .agg(
            F.max("event_time").alias("checked_at"),
            count_distinct(failed_result).alias("failures"),
        )
        .groupBy("tenant_id")
        .agg(
            last_dq_run.run_id.alias("last_dq_run"),
            last_dq_run.failures.alias("last_dq_failures"),
        )
    )
    freshness_dfs = [
        df.groupBy("tenant_id").agg(F.max("ingestion_date").alias(name))
        for name, df in layers.items()
    ]
    health_df = tenant_info_df.filter("is_active").select("tenant_id")
    for freshness_df in freshness_dfs:
        health_df = health_df.join(freshness_df, "tenant_id", "left")
    return (
        health_df.withColumn("gold_lag_days", datediff("products_date", "gold_date"))
        .join(activity_df, "tenant_id", "left")
        .join(dq_summary_df, "tenant_id", "left")
        .fillna(0, ["recent_failures", "last_dq_failures"])
    )


def duration_percentiles(events_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 durations of successful steps, per tenant and overall.

    Overall rows have a null ``tenant_id``. The rank error is at most ``1 / accuracy``.
    """
    seconds = col("duration_seconds")
    valid_df = events_df.filter(
        has_succeeded() & (seconds >= 0) & (seconds < float("inf"))
    )
    group_keys = ["tenant_id", "event_type"]
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = percentile_approx(seconds, list(quantiles.values()), accuracy)
    return (
        deduplicate_events(
            valid_df.dropna(subset=group_keys), *group_keys, "duration_seconds"
        )
        .groupingSets([group_keys, ["event_type"]], *group_keys)
        .agg(
            count("*").alias("event_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _duration() -> Column:
    """Return the event's duration, or null if a clock error made it negative."""
    return when(col("duration_seconds") >= 0, col("duration_seconds"))
