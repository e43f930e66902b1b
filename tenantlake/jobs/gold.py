"""Gold layer jobs: stage silver rows in tenant warehouses and merge them into gold tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tenantlake import schemas
from tenantlake.errors import MappingError
from tenantlake.functions.text import Comparison, case_insensitive_text, exact_value
from tenantlake.jobs.workspace import RUN_DATE, create_run, working_lake
from tenantlake.operators import scd
from tenantlake.operators.merge_spec import FactSpec, MergeSpec, build_dimension
from tenantlake.operators.records import parse_records
from tenantlake.operators.sales import PRODUCT_KEY, PRODUCT_VALUES, latest_products
from tenantlake.plans import gold_load, provisioning, serving, staging
from tenantlake.plans.run import Run
from tenantlake.plans.tenants import active_routes, active_tenants
from tenantlake.schemas import DIM_CATALOG, DIM_PRODUCTS, FACT_ORDERS, PRODUCT_DIMENSION
from tenantlake.session import create_local_dataframe
from tenantlake.sources.inputs import Inputs
from tenantlake.sources.lake import Lake
from tenantlake.sources.table import IdempotencyKey

logger = logging.getLogger(__name__)

PRODUCT_TEXT_COLUMNS = ("product_name", "brand")
CUSTOMER_ATTRIBUTE_COLUMNS = (
    "customer_name",
    "email",
    "city",
    "segment",
    "credit_limit",
)
FIRST_ORDER_RUN = date(2026, 5, 3)


def silver_to_gold_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each active tenant's staging tables from silver and report on each copy."""
    inputs = Inputs(spark, data_dir)
    routes = active_routes(inputs["table_mapping"])
    tenants = active_tenants(inputs["tenant_info"])
    with working_lake(spark) as lake:
        copies = staging.copy_to_staging(Run(lake), inputs.silver(), routes, tenants)
        return staging.staging_report(lake, copies)


def gold_stage_latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one current, valid row per product, so stale versions aren't detected as changes."""
    inputs = Inputs(spark, data_dir)
    spec = MergeSpec(DIM_PRODUCTS, sources={}, business_key=["product_id"])
    tenants = active_tenants(inputs["tenant_info"])
    with working_lake(spark) as lake:
        return staging.stage_latest(
            lake, inputs["silver_products"], spec, "staging_gold_products", tenants
        )


def gold_conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform silver products to the gold schema: truncate long strings, reject invalid rows."""
    products = Inputs(spark, data_dir)["silver_products"]
    with working_lake(spark) as lake:
        return staging.stage_conformed(
            lake, products, PRODUCT_DIMENSION, "conformed_products"
        )


def scd_apply_products(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the latest silver products using the column mapping and return the dimension."""
    return _merge_products(Inputs(spark, data_dir), run_date, exact_value)


def scd_apply_caseless(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge products ignoring case and trailing spaces, like a case-insensitive warehouse."""
    return _merge_products(Inputs(spark, data_dir), run_date, case_insensitive_text)


def scd_atomic_rollback(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge atomically per tenant: an invalid product rolls back its tenant while others commit."""
    inputs = Inputs(spark, data_dir)
    spec = MergeSpec.read(inputs["column_mapping"], DIM_PRODUCTS)
    with working_lake(spark, **inputs.tables(DIM_PRODUCTS)) as lake:
        failed_ids = gold_load.merge_strictly(
            create_run(lake, run_date), inputs["silver_products"], spec
        )
        outcome = when(col("tenant_id").isin(failed_ids), "ROLLED_BACK").otherwise(
            "COMMITTED"
        )
        return lake.dimension(DIM_PRODUCTS).read().withColumn("outcome", outcome)


def scd_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all missed days into gold, recording each day's changes as dated versions."""
    inputs = Inputs(spark, data_dir)
    spec = MergeSpec.read(inputs["column_mapping"], DIM_PRODUCTS)
    with working_lake(spark, **inputs.tables(DIM_PRODUCTS)) as lake:
        gold_load.replay_days(
            lake, inputs["silver_products"], spec, IdempotencyKey("catch-up")
        )
        return lake.dimension(DIM_PRODUCTS).read()


def scd_customers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer dimension from raw files, with its composite key and column renames."""
    inputs = Inputs(spark, data_dir)
    spec = MergeSpec.read(inputs["column_mapping"], "gold_dim_customers")
    with working_lake(spark, inputs.lines_of("bronze_customers")) as lake:
        records = parse_records(
            lake.landing.read(lake.landing.files()), schemas.CUSTOMERS
        )
        # Only columns stored in the dimension may break ties between same-day rows.
        gold_load.replay_days(
            lake, records, spec, IdempotencyKey("backfill"), CUSTOMER_ATTRIBUTE_COLUMNS
        )
        return lake.dimension(spec.table).read().to(schemas.CUSTOMER_DIMENSION)


def scd_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily SCD history for the catalog, including derived margins and price bands.

    If the mapping is invalid, log an error and return an empty DataFrame.
    """
    inputs = Inputs(spark, data_dir)
    with working_lake(spark) as lake:
        try:
            spec = MergeSpec.read(inputs["column_mapping"], DIM_CATALOG)
            gold_load.replay_days(
                lake, inputs["silver_products"], spec, IdempotencyKey("backfill")
            )
        except MappingError as error:
            logger.error("%s is not built: %s", DIM_CATALOG, error)
            return create_local_dataframe(spark, [], schemas.CATALOG_HISTORY)
        return lake.dimension(DIM_CATALOG).read().to(schemas.CATALOG_HISTORY)


def scd_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the new and changed versions a merge would insert, with the changed columns."""
    return scd.change_set(*_prepare_merge_inputs(Inputs(spark, data_dir)))


def scd_type1_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Type 1 values a merge would overwrite, since their history is not retained."""
    return scd.type1_updates(
        *_prepare_merge_inputs(Inputs(spark, data_dir)), PRODUCT_TEXT_COLUMNS
    )


def scd_text_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which name or brand changes a case-insensitive comparison would miss."""
    inputs = Inputs(spark, data_dir)
    latest = latest_products(inputs["silver_products"])
    return scd.text_differences(
        inputs[DIM_PRODUCTS], latest, PRODUCT_KEY, PRODUCT_TEXT_COLUMNS
    )


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dimension against the latest silver products for each tenant."""
    inputs = Inputs(spark, data_dir)
    latest = latest_products(inputs["silver_products"])
    return scd.reconcile(inputs[DIM_PRODUCTS], latest, PRODUCT_KEY, PRODUCT_VALUES)


def dimension_build_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog dimension using the renames and expressions in the column mapping."""
    inputs = Inputs(spark, data_dir)
    latest = latest_products(inputs["silver_products"])
    catalog = build_dimension(
        latest, inputs["column_mapping"], DIM_CATALOG, schemas.CATALOG
    )
    with working_lake(spark) as lake:
        table = lake.warehouse(DIM_CATALOG)
        table.replace(catalog)
        return table.read()


def orders_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_ORDER_RUN,
    second_run: date = RUN_DATE,
) -> DataFrame:
    """Upsert orders into the fact table: those ingested before ``first_run``, then later ones."""
    with working_lake(spark) as lake:
        inputs = Inputs(spark, data_dir)
        _upsert_orders(lake, inputs["silver_orders"], inputs, first_run, second_run)
        return lake.facts(FACT_ORDERS).read()


def tenant_warehouse_serving(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_ORDER_RUN,
    second_run: date = RUN_DATE,
) -> DataFrame:
    """Create, register and load a warehouse per active tenant, then count its rows via SQL.

    The entries remain in the session catalog and point to the job's working copies.
    """
    inputs = Inputs(spark, data_dir)
    tenants = active_tenants(inputs["tenant_info"])
    spec = MergeSpec.read(inputs["column_mapping"], DIM_PRODUCTS)
    dimension, products, orders = (
        inputs[name].filter(col("tenant_id").isin(tenants))
        for name in (DIM_PRODUCTS, "silver_products", "silver_orders")
    )
    with working_lake(spark, **{DIM_PRODUCTS: dimension}) as lake:
        run = create_run(lake, second_run)
        warehouses = provisioning.create_warehouses(run, tenants)
        lake.serve()
        gold_load.merge_latest(run, products, spec)
        _upsert_orders(lake, orders, inputs, first_run, second_run)
        return serving.count_warehouse_rows(warehouses)


def _upsert_orders(
    lake: Lake, orders: DataFrame, inputs: Inputs, first_run: date, second_run: date
) -> None:
    order_by = schemas.VERSION_ORDER["silver_orders"]
    is_first_batch = col("ingestion_date") < first_run
    spec = FactSpec.read(inputs["column_mapping"], FACT_ORDERS, order_by)
    for run_date, batch_filter in (
        (first_run, is_first_batch),
        (second_run, ~is_first_batch),
    ):
        gold_load.upsert_facts(
            create_run(lake, run_date), orders.filter(batch_filter), spec
        )


def _merge_products(
    inputs: Inputs, run_date: date, comparison: Comparison
) -> DataFrame:
    spec = MergeSpec.read(inputs["column_mapping"], DIM_PRODUCTS, comparison)
    with working_lake(inputs.spark, **inputs.tables(DIM_PRODUCTS)) as lake:
        gold_load.merge_latest(
            create_run(lake, run_date), inputs["silver_products"], spec
        )
        return lake.dimension(DIM_PRODUCTS).read()


def _prepare_merge_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame, MergeSpec]:
    spec = MergeSpec.read(inputs["column_mapping"], DIM_PRODUCTS)
    staged = scd.select_valid_rows(
        scd.validate_latest(inputs["silver_products"], spec), spec
    )
    return inputs[DIM_PRODUCTS], staged, spec
