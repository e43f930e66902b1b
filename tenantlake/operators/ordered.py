"""Skew-resistant, order-dependent operations that never send all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    when,
    window,
)

from tenantlake.operators.keyed import join_per_key
from tenantlake.session import materialize


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the cumulative sum of ``amount`` per key, including the current row.

    Rows are range-partitioned by ``keys`` and ``order_by``, so a hot key spans many partitions.
    Sums are computed within each partition, then offset by the key's total in earlier partitions.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumns(
        {"_range": spark_partition_id(), "_amount": amount}
    )
    # Range boundaries come from sampling, so materialize once to keep partition ids stable.
    partitioned_df = materialize(partitioned_df, "ranges")
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum("_amount").alias("_amount"))
        .select(*keys, "_range", F.sum("_amount").over(offset_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    local_sum = F.sum("_amount").over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_per_key(
            partitioned_df.withColumn(output_column, local_sum),
            offsets_df,
            [*keys, "_range"],
        )
        .withColumn(output_column, col(output_column) + coalesce("_carried", lit(0)))
        .drop("_range", "_amount", "_carried")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles of ``value_column`` per key, ignoring nulls.

    ``percentiles`` maps each output column to a percent; its rank is ``ceil(percent * n / 100)``.
    """
    counts_df = (
        df.filter(col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    ranked_df = running_total(counts_df, keys, [value_column], col("count"), "_place")
    group_sizes_df = ranked_df.groupBy(*keys).agg(F.sum("count").alias("_size"))

    def get_percentile(percent: int) -> Column:
        return F.min(
            when(col("_place") * 100 >= col("_size") * percent, col(value_column))
        )

    aggregates = [
        get_percentile(percent).alias(name) for name, percent in percentiles.items()
    ]
    return join_per_key(ranked_df, group_sizes_df, keys).groupBy(*keys).agg(*aggregates)


def with_time_bucket(df: DataFrame, time_column: str, width: timedelta) -> DataFrame:
    """Add ``slot``, the start of the tumbling window of ``width`` containing ``time_column``."""
    return df.withColumn(
        "slot", window(time_column, f"{width.total_seconds():f} seconds").start
    )


def sessionize_buckets(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    **aggregates: Column,
) -> DataFrame:
    """Group each key's rows into sessions in which consecutive rows are at most ``gap`` apart.

    Rows in a time bucket of width ``gap`` always share a session, so they are pre-aggregated and
    only buckets are sorted. The bucket count is bounded by the time span, regardless of key skew.
    Returns one row per key and ``slot`` with the ``aggregates``, ``first_at``, ``last_at`` and
    ``burst_start`` (the session start).
    """
    buckets_df = (
        with_time_bucket(df, time_column, gap)
        .groupBy(*keys, "slot")
        .agg(
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    bucket_window = Window.partitionBy(*keys).orderBy("slot")
    continues_session = col("first_at") <= lag("last_at").over(bucket_window) + lit(gap)
    session_start = when(continues_session, None).otherwise(col("first_at"))
    session_starts_df = buckets_df.withColumn("burst_start", session_start)
    return session_starts_df.withColumn(
        "burst_start", F.max("burst_start").over(bucket_window)
    )
