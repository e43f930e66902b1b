"""Detect schema drift between tenants' warehouse tables and the expected schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from tenantlake.functions.columns import first_matching_label, is_true

_COLUMN_KEY = ["table_name", "column_name"]


def detect_schema_drift(
    tenant_info: DataFrame, actual_columns: DataFrame, expected_columns: DataFrame
) -> DataFrame:
    """Return each active tenant's drifted columns with their expected and actual types.

    ``actual_columns`` lists each tenant's columns, and ``expected_columns`` the target schema.
    ``drift`` is MISSING_TABLE, MISSING_COLUMN, EXTRA_COLUMN or OTHER_TYPE. Names and types are
    case-insensitive. Spaces in types and tables outside the target schema are ignored.
    """
    active_tenants = tenant_info.filter("is_active").select("tenant_id").distinct()
    expected_types = _aggregate_column_types(expected_columns, "wanted_type")
    # A release's schema doesn't grow with the tenant count, so it is safe to collect into one array.
    release_schema = expected_types.agg(collect_list(struct("*"))).scalar()
    expected = active_tenants.withColumn("release", release_schema).select(
        "tenant_id", inline("release")
    )
    actual = (
        _aggregate_column_types(actual_columns, "actual_type", "tenant_id")
        .join(active_tenants, "tenant_id", "left_semi")
        .join(expected_types.select("table_name"), "table_name", "left_semi")
    )
    joined = expected.withColumn("is_wanted", lit(True)).join(
        actual.withColumn("is_held", lit(True)), ["tenant_id", *_COLUMN_KEY], "full"
    )
    actual_column_count = count("is_held").over(
        Window.partitionBy("tenant_id", "table_name")
    )
    drift = first_matching_label(
        {
            "MISSING_TABLE": actual_column_count == 0,
            "MISSING_COLUMN": ~is_true("is_held"),
            "EXTRA_COLUMN": ~is_true("is_wanted"),
            "OTHER_TYPE": ~col("wanted_type").eqNullSafe(col("actual_type")),
        }
    )
    classified = joined.select(
        "tenant_id", *_COLUMN_KEY, drift.alias("drift"), "wanted_type", "actual_type"
    )
    return classified.filter(col("drift").isNotNull())


def _aggregate_column_types(
    columns: DataFrame, alias: str, *group_by: str
) -> DataFrame:
    """Return one row per column, with its distinct types sorted and pipe-delimited."""
    types = sort_array(collect_set(replace(lower("data_type"), lit(" "))))
    return columns.groupBy(
        *group_by, *(lower(name).alias(name) for name in _COLUMN_KEY)
    ).agg(when(size(types) > 0, array_join(types, "|")).alias(alias))
