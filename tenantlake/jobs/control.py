"""Control plane jobs: settings, mappings, the tenant registry and schema rollouts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField

from tenantlake.functions.columns import warehouse_name
from tenantlake.jobs.workspace import INGESTION_DATE, RUN_DATE, create_run, working_lake
from tenantlake.operators import mapping, settings
from tenantlake.operators.drift import detect_schema_drift
from tenantlake.operators.profiling import tenant_shares
from tenantlake.operators.registry import audit_registry
from tenantlake.plans import provisioning
from tenantlake.plans.mapping_copies import sync_mappings
from tenantlake.plans.rollout import roll_out_column
from tenantlake.plans.run import Run
from tenantlake.plans.silver_load import require_folder_date
from tenantlake.schemas import DIM_PRODUCTS
from tenantlake.session import new_work_folder
from tenantlake.sources.aliases import read_alias, register_aliases
from tenantlake.sources.inputs import Inputs, resolve_lake_table
from tenantlake.sources.manifest import read_manifest, write_manifest

TENANT_DATA_TABLES = ("bronze_lines", "silver_orders", "silver_products", DIM_PRODUCTS)
ALIASES = {
    "bronze_raw": "bronze_lines",
    "sales.silver_orders": "silver_orders",
    "sales.silver_products": "silver_products",
    "reporting.gold_dim_products": DIM_PRODUCTS,
    "control.data_quality_results": "data_quality_results",
}


def config_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each environment's required settings, flagging any that would fail a run."""
    return settings.resolve_settings(Inputs(spark, data_dir)["env_config"])


def config_bootstrap_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the bootstrap settings for provisioning into one row per environment."""
    keys = {"sp_client_id": settings.CLIENT_ID, "deployment_id": settings.DEPLOYMENT_ID}
    return settings.pivot_settings(Inputs(spark, data_dir)["env_config"], keys)


def mapping_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate mapping identifiers, keys and expressions before execution."""
    inputs = Inputs(spark, data_dir)
    return mapping.validate_mappings(inputs["table_mapping"], inputs["column_mapping"])


def mapping_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each table's downstream lineage for impact analysis of bad files or changes."""
    inputs = Inputs(spark, data_dir)
    return mapping.build_lineage(inputs["table_mapping"], inputs["column_mapping"])


def scd_merge_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe what each gold table's merge would match, compare and write, without running it."""
    return mapping.describe_merges(Inputs(spark, data_dir)["column_mapping"])


def mapping_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the mappings to each active tenant's warehouse and return the column mappings."""
    control = Inputs(spark, data_dir).control_tables()
    active_tenants = control.tenant_info.filter("is_active")
    with working_lake(spark) as lake:
        synced = sync_mappings(
            lake, active_tenants, control.table_mapping, control.column_mapping
        )
    mappings = synced.filter(col("column_mapping").isNotNull())
    return mappings.select("tenant_id", "column_mapping.*", "mapping_version").drop(
        "is_active"
    )


def run_plan(
    spark: SparkSession,
    data_dir: str,
    ingestion_date: str = INGESTION_DATE,
    landing_root: str = "Files/sales",
) -> DataFrame:
    """Resolve each active tenant's files, tables and warehouse for an ingestion date."""
    inputs = Inputs(spark, data_dir)
    load_date = require_folder_date(ingestion_date)
    return mapping.build_run_plan(
        inputs["tenant_info"], inputs["table_mapping"], load_date, landing_root
    )


def tenant_manifest_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted JSON manifest of active tenants, then read back and return its entries."""
    path = new_work_folder(spark, "manifest")
    write_manifest(Inputs(spark, data_dir)["tenant_info"], path)
    return read_manifest(spark, path)


def tenant_onboarding(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Provision and register new tenants found in product data, and return their initial load."""
    inputs = Inputs(spark, data_dir)
    with working_lake(spark, **inputs.tables("tenant_info")) as lake:
        new_tenants = provisioning.onboard_new_tenants(
            create_run(lake, run_date),
            inputs.control_tables(),
            inputs["silver_products"],
            DIM_PRODUCTS,
        )
        return (
            lake.dimension(DIM_PRODUCTS)
            .read(new_tenants)
            .withColumn("warehouse_name", warehouse_name())
        )


def tenant_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge tenants flagged for deletion from every layer and return the audit rows."""
    inputs = Inputs(spark, data_dir)
    with working_lake(spark, **inputs.tables(*TENANT_DATA_TABLES)) as lake:
        tables = {name: resolve_lake_table(lake, name) for name in TENANT_DATA_TABLES}
        return provisioning.purge_flagged_tenants(
            Run(lake), inputs["tenant_info"], tables
        )


def tenant_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenant isolation violations and mismatches between the registry and stored data."""
    inputs = Inputs(spark, data_dir)
    return audit_registry(inputs["tenant_info"], inputs.tables(*TENANT_DATA_TABLES))


def gold_schema_rollout(
    spark: SparkSession,
    data_dir: str,
    column: str = "unit_of_measure",
    column_type: str = "string",
    continue_on_failure: bool = False,
) -> DataFrame:
    """Add a column to each active tenant's product dimension, and return the audit rows."""
    inputs = Inputs(spark, data_dir)
    field = StructField(column, DataType.fromDDL(column_type))
    with working_lake(spark, **inputs.tables(DIM_PRODUCTS)) as lake:
        table = lake.dimension(DIM_PRODUCTS)
        return roll_out_column(
            Run(lake), inputs["tenant_info"], table, field, continue_on_failure
        )


def gold_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns and type mismatches in active tenants' warehouses."""
    inputs = Inputs(spark, data_dir)
    actual = inputs["warehouse_columns"]
    expected = inputs["warehouse_definition"]
    return detect_schema_drift(inputs["tenant_info"], actual, expected)


def namespace_alias_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register stable aliases for external tables and count rows per alias and tenant."""
    inputs = Inputs(spark, data_dir)
    register_aliases(
        spark, {alias: inputs.target(name) for alias, name in ALIASES.items()}
    )
    shares = tenant_shares({alias: read_alias(spark, alias) for alias in ALIASES})
    return shares.withColumnRenamed("table_name", "alias_name")
