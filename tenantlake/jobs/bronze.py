"""Bronze layer jobs: ingest, profile and validate raw files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenantlake.jobs.workspace import working_lake
from tenantlake.operators import deliveries, records
from tenantlake.operators.records import CsvRecords
from tenantlake.plans.silver_load import landing_inventory, screen_records
from tenantlake.schemas import ORDERS, PRODUCTS
from tenantlake.sources.inputs import Inputs


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all delivered files unchanged so loads can be replayed, and return the inventory."""
    with working_lake(spark, Inputs(spark, data_dir)["bronze_lines"]) as lake:
        return landing_inventory(lake)


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values, flagging any loss of leading zeros."""
    return records.infer_types(
        CsvRecords.of_table(Inputs(spark, data_dir)["bronze_lines"])
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where order and product file headers differ from the expected schemas."""
    expected_schemas = {"bronze_orders": ORDERS, "bronze_products": PRODUCTS}
    return records.header_drift(
        Inputs(spark, data_dir)["bronze_lines"], expected_schemas
    )


def bronze_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate all records and quarantine invalid ones with their raw text and reason."""
    with working_lake(spark) as lake:
        return screen_records(
            lake, CsvRecords.of_table(Inputs(spark, data_dir)["bronze_lines"])
        )


def bronze_delivery_status(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 5, 6),
    last_day: date = date(2026, 5, 8),
) -> DataFrame:
    """Report whether each expected file was on time, late, empty or missing."""
    inputs = Inputs(spark, data_dir)
    return deliveries.delivery_status(
        inputs["bronze_lines"],
        inputs["tenant_info"],
        inputs["table_mapping"],
        first_day,
        last_day,
    )


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order partitions that need loading and report what a load would change."""
    inputs = Inputs(spark, data_dir)
    bronze_orders = CsvRecords.of_table(inputs.lines_of("bronze_orders"))
    return deliveries.reconcile_slices(bronze_orders, inputs["silver_orders"], ORDERS)
