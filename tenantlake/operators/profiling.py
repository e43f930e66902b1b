"""Per-tenant data profiling: row counts, column statistics and HyperLogLog (HLL) sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tenantlake.functions.columns import quoted_col, first_matching_label
from tenantlake.operators.keyed import group_by_key_sets, union_all
from tenantlake.schemas import AUDIT, PARTITION_KEY, STRING

# 2**14 buckets: at most 16 KB per sketch, with a standard error of about 0.8 percent.
SKETCH_BITS = 14

# Grouping sets add every grouping column to each row, and Spark allows at most 64 such columns.
_COLUMNS_PER_SCAN = 16


def tenant_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per ``table_name`` and tenant, omitting tenants with no rows."""
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), "tenant_id")
        for name, df in tables.items()
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("table_name", "tenant_id")
        .agg(count("*").alias("row_count"))
    )


def tenant_shares(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return :func:`tenant_row_counts` with each tenant's ``row_share`` of the table."""
    total = F.sum("row_count").over(Window.partitionBy("table_name"))
    return tenant_row_counts(tables).withColumn("row_share", col("row_count") / total)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics per tenant and business column.

    Reports null, distinct and most-frequent-value counts, and the maximum string length.
    Wide tables are profiled in several scans, each reading only one batch of columns.
    """
    schema = df.drop(*AUDIT.names).schema
    offsets = range(0, len(schema), _COLUMNS_PER_SCAN)
    return union_all(
        _profile_column_batch(df, schema[i : i + _COLUMNS_PER_SCAN]) for i in offsets
    )


def _profile_column_batch(df: DataFrame, schema: StructType) -> DataFrame:
    value_counts, grouping_flags = group_by_key_sets(
        df, ["tenant_id"], [[name] for name in schema.names], _rows=count("*")
    )
    # Within one column's grouping set, all other profiled columns are null.
    non_null_count = coalesce(
        *(when(quoted_col(c).isNotNull(), col("_rows")) for c in schema.names)
    )
    string_cols = [
        quoted_col(field.name) for field in schema if field.dataType == STRING
    ]
    return (
        value_counts.select(
            "tenant_id",
            first_matching_label(dict(zip(schema.names, grouping_flags))).alias(
                "column_name"
            ),
            "_rows",
            coalesce(non_null_count, lit(0)).alias("_present"),
            length(coalesce(*string_cols, lit(None).cast("string"))).alias("_length"),
        )
        .groupBy("tenant_id", "column_name")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum(col("_rows") - col("_present")).alias("null_count"),
            count_if(col("_present") > 0).alias("distinct_count"),
            F.max("_present").alias("top_count"),
            F.max("_length").alias("max_length"),
        )
    )


def build_partition_sketches(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute the ``value_count`` and a mergeable HLL ``sketch`` per partition and column."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            hll_sketch_agg(name, SKETCH_BITS).alias("sketch"),
        )
        for name in column_names
    ]
    per_partition = df.groupBy(*PARTITION_KEY).agg(array(*summaries).alias("summaries"))
    return per_partition.select(*PARTITION_KEY, inline("summaries"))


def estimate_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from sketches, per partition and per tenant (with a null date)."""
    per_tenant = sketches.groupBy("tenant_id", "column_name").agg(
        F.sum("value_count").alias("value_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = least(hll_sketch_estimate("sketch"), "value_count").alias(
        "distinct_estimate"
    )
    return union_all([sketches, per_tenant]).select(
        *PARTITION_KEY, "column_name", "value_count", estimate
    )
