"""Reports on the table and column mappings, and their binding to tenants."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    inline,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from tenantlake.functions.allow_list import is_valid_identifier, is_unsafe_expression
from tenantlake.functions.columns import (
    all_of,
    explode_matching_labels,
    is_non_empty,
    is_true,
    add_prefix,
    warehouse_name,
)
from tenantlake.operators.keyed import union_all
from tenantlake.schemas import GOLD_NAMESPACE, SILVER_NAMESPACE, PARTITION_KEY
from tenantlake.session import materialize

# Table mapping columns that name each layer's table, from upstream to downstream.
LAYERS = ("source_table", "silver_table", "staging_gold_table", "gold_table")

_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def join_tenant_mappings(
    tenants_df: DataFrame, table_mapping_df: DataFrame
) -> DataFrame:
    """Join each tenant to its active tenant-specific and global (null tenant) table mappings.

    The mapping's own ``tenant_id`` is kept as ``scope``. Every tenant is looked up under two
    scopes, its id and null, which keeps this an equi-join.
    """
    scopes_df = tenants_df.withColumn("_scope", explode(array("tenant_id", lit(None))))
    active_df = table_mapping_df.filter("is_active").withColumnRenamed(
        "tenant_id", "scope"
    )
    return scopes_df.join(active_df, col("_scope").eqNullSafe(col("scope"))).drop(
        "_scope"
    )


def file_path(folder_date: Column) -> Column:
    """Build the path of a tenant's source file for a date, relative to the landing zone."""
    path_template = "tenant_id=%s/ingestion_date=%s/%s.csv"
    return format_string(path_template, "tenant_id", folder_date, "source_table")


def build_run_plan(
    tenant_info_df: DataFrame,
    table_mapping_df: DataFrame,
    folder_date: str,
    landing_root: str,
) -> DataFrame:
    """List each active tenant's distinct files, tables and warehouse binding for a date."""
    binding_columns = ["workspace_id", "warehouse_id", "connection_string"]

    def qualify_table_name(table_column: str) -> Column:
        return concat(warehouse_name(), lit(f".{GOLD_NAMESPACE}."), table_column)

    return (
        join_tenant_mappings(
            tenant_info_df.filter("is_active").select("tenant_id", *binding_columns),
            table_mapping_df,
        )
        .dropna(subset=["source_table", "silver_table"])
        .select(
            "tenant_id",
            concat(lit(f"{landing_root}/"), file_path(lit(folder_date))).alias(
                "source_path"
            ),
            add_prefix(f"{SILVER_NAMESPACE}.", "silver_table").alias("silver_name"),
            qualify_table_name("staging_gold_table").alias("staging_name"),
            qualify_table_name("gold_table").alias("gold_name"),
            *binding_columns,
            all_of(map(is_non_empty, binding_columns)).alias("bound"),
        )
        .distinct()
    )


def validate_mappings(
    table_mapping_df: DataFrame, column_mapping_df: DataFrame
) -> DataFrame:
    """Return one row per mapping row and violation. SQL is pattern-matched, never evaluated."""
    table_violation = explode_matching_labels(
        {
            "BAD_NAME": ~all_of(is_valid_identifier(col(name)) for name in LAYERS),
            "NO_WATERMARK": (col("load_strategy") == "incremental")
            & col("watermark_column").isNull(),
        }
    )
    known_ids_df = table_mapping_df.select(
        "table_map_id", lit(True).alias("_known")
    ).distinct()
    table_window = Window.partitionBy("target_table")
    column_window = Window.partitionBy("target_table", "target_column")
    map_id = col("column_map_id")
    active_df = (
        column_mapping_df.filter("is_active")
        .join(known_ids_df, "table_map_id", "left")
        .withColumn("_keyed", bool_or(is_true("is_primary_key")).over(table_window))
        .withColumn(
            "_shared",
            F.min(map_id).over(column_window) != F.max(map_id).over(column_window),
        )
    )
    identifier_columns = (
        "source_table",
        "source_column",
        "target_table",
        "target_column",
    )
    has_id_and_target = concat(map_id, "target_table", "target_column").isNotNull()
    column_violation = explode_matching_labels(
        {
            "BAD_NAME": ~all_of(
                is_valid_identifier(col(name)) for name in identifier_columns
            ),
            "ORPHAN": ~is_true("_known"),
            "BOTH_TYPES": col("is_scd_type1") & col("is_scd_type2"),
            "NO_KEY": col("target_table").isNull() | ~col("_keyed"),
            "DUPLICATE_TARGET": has_id_and_target & col("_shared"),
            "UNSAFE_EXPRESSION": is_unsafe_expression(col("transformation_logic")),
        }
    )
    return (
        table_mapping_df.select(lit("table_mapping"), "table_map_id", table_violation)
        .union(
            active_df.select(lit("column_mapping"), "column_map_id", column_violation)
        )
        .toDF("mapping_table", "map_id", "violation")
        .distinct()
    )


def describe_merges(column_mapping_df: DataFrame) -> DataFrame:
    """List the ``source=target`` pairs that each gold table's merge joins on, compares and writes."""
    column_pair = concat_ws("=", "source_column", "target_column")

    def format_pairs(pairs: Column) -> Column:
        return nullif(array_join(sort_array(pairs), ", "), lit(""))

    def format_flagged_pairs(*flags: str) -> Column:
        return format_pairs(collect_set(when(all_of(map(is_true, flags)), column_pair)))

    passthrough_pairs = [
        when(~bool_or(col("target_column") == name), f"{name}={name}")
        for name in PARTITION_KEY
    ]
    return (
        column_mapping_df.filter("is_active")
        .dropna(subset=["target_table", "source_column", "target_column"])
        .groupBy("target_table")
        .agg(
            format_flagged_pairs("is_primary_key").alias("key_columns"),
            format_flagged_pairs("is_scd_type1").alias("type1_set"),
            format_flagged_pairs("is_scd_type1", "track_changes").alias(
                "type1_compare"
            ),
            format_flagged_pairs("is_scd_type2", "track_changes").alias(
                "type2_compare"
            ),
            format_pairs(
                concat(collect_set(column_pair), array(*passthrough_pairs))
            ).alias("insert_columns"),
        )
        .withColumn("runnable", col("key_columns").isNotNull())
    )


def build_lineage(
    table_mapping_df: DataFrame, column_mapping_df: DataFrame
) -> DataFrame:
    """Return every upstream/downstream table pair with its shortest path length in ``hops``.

    Runs a breadth-first search from all tables at once. Each level is materialized, and the search
    ends when a level finds no new pair, so it terminates even if the graph has cycles.
    """
    edge_columns = ["upstream_table", "downstream_table"]
    layer_edges = [
        struct(
            col(upstream).alias(edge_columns[0]), col(downstream).alias(edge_columns[1])
        )
        for upstream, downstream in zip(LAYERS, LAYERS[1:])
    ]
    edges_df = (
        table_mapping_df.filter("is_active")
        .select(inline(array(*layer_edges)))
        .union(
            column_mapping_df.filter("is_active").select("source_table", "target_table")
        )
        .dropna()
        .distinct()
    )
    visited_df = frontier_df = materialize(
        edges_df.withColumn("hops", lit(1)), "lineage"
    )
    next_hop_df = frontier_df.select(*edge_columns).toDF("via", "next_table")
    for hops in count(2):
        observation = Observation()
        frontier_df = materialize(
            frontier_df.join(next_hop_df, col("downstream_table") == col("via"))
            .select("upstream_table", "next_table", lit(hops))
            .toDF(*edge_columns, "hops")
            .union(visited_df)
            .groupBy(*edge_columns)
            .agg(F.min("hops").alias("hops"))
            .filter(col("hops") == hops)
            .observe(observation, F.count("*").alias("pairs")),
            "lineage",
        )
        if not observation.get["pairs"]:
            return visited_df
        visited_df = visited_df.union(frontier_df)


def build_tenant_mappings(
    tenants_df: DataFrame, table_mapping_df: DataFrame, column_mapping_df: DataFrame
) -> DataFrame:
    """Return each tenant's distinct mappings as ``table_mapping`` or ``column_mapping`` structs.

    ``mapping_version`` is a hash of the tenant's set of rows: equal sets have equal versions.
    """
    original_columns = [
        col("scope" if name == "tenant_id" else name).alias(name)
        for name in table_mapping_df.columns
    ]
    mapped_tables_df = join_tenant_mappings(
        tenants_df.select("tenant_id"), table_mapping_df
    )
    mapped_columns_df = mapped_tables_df.select("tenant_id", "table_map_id").join(
        column_mapping_df.filter("is_active"), "table_map_id"
    )
    tenant_mappings_df = union_all(
        [
            mapped_tables_df.select(
                "tenant_id", struct(*original_columns).alias("table_mapping")
            ),
            mapped_columns_df.select(
                "tenant_id", struct(*column_mapping_df.columns).alias("column_mapping")
            ),
        ]
    ).distinct()
    row_digest = sha2(
        to_json(struct("table_mapping", "column_mapping"), _MICROSECOND_JSON_OPTIONS),
        256,
    )
    set_digest = sha2(array_join(sort_array(collect_list(row_digest)), ""), 256)
    versions_df = tenant_mappings_df.groupBy("tenant_id").agg(
        set_digest.alias("mapping_version")
    )
    return tenant_mappings_df.join(versions_df, "tenant_id")


def from_dimension_mapping(dim_col_mapping_df: DataFrame) -> DataFrame:
    """Convert a dimension mapping (``dim_name``, ``transform_expr``, ...) to a column mapping.

    If several rows map the same target column, the earliest created takes precedence.
    """
    renamed_df = dim_col_mapping_df.withColumnsRenamed(
        {
            "dim_name": "target_table",
            "transform_expr": "transformation_logic",
            "is_business_key": "is_primary_key",
        }
    )
    return renamed_df.withColumns(
        {"column_map_id": col("created_at").cast("string"), "is_nullable": lit(True)}
    )
