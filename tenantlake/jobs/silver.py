"""Jobs that load the shared silver tables, or read and summarize them."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tenantlake.errors import MissingDataError
from tenantlake.jobs.workspace import LOAD_TIME, working_lake
from tenantlake.operators import profiling
from tenantlake.operators.keyed import union_all
from tenantlake.operators.sales import latest_orders
from tenantlake.plans import serving, silver_load
from tenantlake.plans.run import Run
from tenantlake.plans.silver_load import AS_AGREED
from tenantlake.plans.staging import stage_extract
from tenantlake.plans.tenants import active_routes
from tenantlake.schemas import AUDIT, CUSTOMERS, ORDERS, ORIGIN, STRING, columns
from tenantlake.sources.inputs import Inputs


def bronze_to_silver_orders(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load all landed order files, overwriting their partitions, and return the silver table."""
    inputs = Inputs(spark, data_dir)
    target = "silver_orders"
    with working_lake(
        spark, inputs.lines_of("bronze_orders"), **inputs.tables(target)
    ) as lake:
        silver_load.load_files(
            Run(lake, run_time=run_time), lake.landing.files(), target
        )
        return (
            lake.silver(target)
            .read()
            .to(columns(ORDERS, columns(promo_code=STRING), AUDIT))
        )


def bronze_to_silver_mapped_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load all files into their mapped silver tables and return a per-partition load report."""
    inputs = Inputs(spark, data_dir)
    routes = active_routes(inputs["table_mapping"])
    lines = inputs.lines_of(*(route.source_table for route in routes))
    with working_lake(spark, lines, **inputs.silver()) as lake:
        run = Run(lake, run_time=run_time)
        load_results = silver_load.load_mapped(
            run, routes, lake.landing.files(), AS_AGREED
        )
        return silver_load.load_report(spark, load_results)


def silver_sql_serving(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Register silver tables as ``sales.<name>``, load all files, and profile the tables via SQL.

    The tables remain registered in the session catalog and point to the job's copies.
    """
    inputs = Inputs(spark, data_dir)
    routes = active_routes(inputs["table_mapping"])
    lines = inputs.lines_of(*(route.source_table for route in routes))
    with working_lake(spark, lines, **inputs.silver()) as lake:
        lake.serve()
        run = Run(lake, run_time=run_time)
        silver_load.load_mapped(run, routes, lake.landing.files(), AS_AGREED)
        return serving.profile_silver_tables(spark, lake.table_names("silver"))


def silver_slice_reload(
    spark: SparkSession,
    data_dir: str,
    tenant_id: str = "tenant1",
    ingestion_date: str = "20260505",
    source_table: str = "bronze_products",
    target: str = "silver_products",
    run_id: str = "reload",
    environment: str = "DEV",
    run_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Reload one corrected file and return the full table; a missing file is only logged."""
    inputs = Inputs(spark, data_dir)
    routes = [
        r for r in active_routes(inputs["table_mapping"]) if r.silver_table == target
    ]
    lines = inputs.lines_of(
        source_table, *(route.source_table for route in routes)
    ).filter(
        (col("tenant_id") == tenant_id)
        & (col("ingestion_date") == silver_load.require_folder_date(ingestion_date))
    )
    existing_tables = inputs.tables(target) if target in inputs else {}
    with working_lake(spark, lines, **existing_tables) as lake:
        run = Run(lake, run_id, run_time)
        run = run.in_environment(inputs["env_config"], environment, strict=False)
        with suppress(MissingDataError):
            silver_load.reload_slice(
                run, tenant_id, ingestion_date, source_table, target, routes=routes
            )
        silver_df = lake.silver(target).read()
    return (
        silver_df.select(existing_tables[target].columns)
        if existing_tables
        else silver_df
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer files one day at a time, evolving the table schema as their columns change."""
    target = "silver_customers"
    with working_lake(
        spark, Inputs(spark, data_dir).lines_of("bronze_customers")
    ) as lake:
        run, table = Run(lake), lake.silver(target)
        files = silver_load.dated_files(run, lake.landing.files(), target)
        for day in sorted({file.date for file in files}):
            silver_load.load_files(
                run, [file for file in files if file.date == day], target
            )
        output_schema = columns(CUSTOMERS, columns(loyalty_tier=STRING), ORIGIN)
        table.extend(output_schema)
        return table.read().select(*output_schema.names)


def silver_incremental_extract(
    spark: SparkSession, data_dir: str, watermark: datetime = datetime(2026, 5, 3)
) -> DataFrame:
    """Extract orders in full or incrementally after ``watermark``, per each tenant's mapping."""
    inputs = Inputs(spark, data_dir)
    with working_lake(spark) as lake:
        return stage_extract(
            lake,
            inputs["silver_orders"],
            "silver_orders",
            inputs["table_mapping"],
            watermark,
        )


def silver_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order, with its version count and first ingestion date."""
    return latest_orders(
        Inputs(spark, data_dir)["silver_orders"],
        versions=count("*"),
        first_ingestion_date=F.min("ingestion_date"),
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every silver column by tenant, to inform quality rules and column sizing."""
    return union_all(
        profiling.profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in Inputs(spark, data_dir).silver().items()
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products from stored per-partition sketches."""
    orders = Inputs(spark, data_dir)["silver_orders"]
    sketches = profiling.build_partition_sketches(
        orders, ["order_id", "customer_id", "product_id"]
    )
    with working_lake(spark) as lake:
        sketch_table = lake.summaries("silver_orders")
        sketch_table.replace(sketches)
        return profiling.estimate_cardinality(sketch_table.read())
