"""Profile the tables that a served lake exposes through Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    struct,
)

from tenantlake.functions.columns import quoted_col, quote_identifier
from tenantlake.operators.keyed import union_all
from tenantlake.schemas import AUDIT, DIM_PRODUCTS, FACT_ORDERS, SILVER_NAMESPACE
from tenantlake.session import distinct_values

_EMPTY_ROWS_SQL = "SELECT '', 0L, true, true WHERE false"
_WAREHOUSE_ROWS_SQL = f"""
    SELECT '{{0}}', product_id, is_active, false FROM {{0}}.{DIM_PRODUCTS}
    UNION ALL SELECT '{{0}}', product_id, false, true FROM {{0}}.{FACT_ORDERS}
"""
_WAREHOUSE_COUNTS_SQL = """
    SELECT sql_schema, sum(versions) AS dimension_rows, sum(active) AS active_rows,
        sum(orders) AS fact_rows, sum(if(active > 0 AND product_id IS NOT NULL, orders, 0))
        AS matched_orders
    FROM (
        SELECT sql_schema, product_id, count_if(NOT is_order) AS versions,
            count_if(is_active) AS active, count_if(is_order) AS orders
        FROM ({0}) AS stored (sql_schema, product_id, is_active, is_order) GROUP BY ALL
    )
    GROUP BY ALL
"""


def profile_silver_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return the data type and counts per served silver table, tenant and business column.

    Columns that are entirely null for a tenant are omitted.
    """
    profiles = []
    for name in table_names:
        df = spark.sql(f"SELECT * FROM {SILVER_NAMESPACE}.{quote_identifier(name)}")
        column_stats = [
            struct(
                lower(lit(field.name)).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                count(quoted_col(field.name)).alias("value_count"),
            )
            for field in df.schema
        ]
        # Partition paths don't distinguish empty strings from null, and a tenant id is never null.
        tenant_id = coalesce("tenant_id", lit("")).alias("tenant_id")
        table_name = lit(f"{SILVER_NAMESPACE}.{name}").alias("table_name")
        tenant_stats_df = df.groupBy(tenant_id).agg(
            array(*column_stats).alias("described")
        )
        profiles.append(
            tenant_stats_df.select(table_name, "tenant_id", inline("described"))
        )
    return (
        union_all(profiles)
        .filter(~col("column_name").isin(AUDIT.names))
        .filter("value_count > 0")
    )


def count_warehouse_rows(directory_df: DataFrame) -> DataFrame:
    """Return each warehouse in ``directory_df`` with unfiltered row counts from its SQL schema.

    The counts cover product versions, active versions, orders, and orders whose product has an
    active version.
    """
    queries = map(
        _WAREHOUSE_ROWS_SQL.format, distinct_values(directory_df, "sql_schema")
    )
    union_sql = " UNION ALL ".join([_EMPTY_ROWS_SQL, *queries])
    counts_df = directory_df.sparkSession.sql(_WAREHOUSE_COUNTS_SQL.format(union_sql))
    joined_df = directory_df.join(counts_df, "sql_schema", "left")
    return joined_df.select(*directory_df.columns, *counts_df.columns[1:]).fillna(0)
