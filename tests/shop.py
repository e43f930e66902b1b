"""Minimal test setup for a daily run: one product feed, one quality rule and a few tenants."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from tenantlake.schemas import DIM_PRODUCTS, PRODUCTS
from tenantlake.sources.lake import ControlTables, Lake
from tests.building import write_landing_file, mapped, rules_table, table

DAY = "20260506"

PRODUCT_ROUTE = {
    "table_map_id": "1",
    "source_table": "bronze_products",
    "silver_table": "silver_products",
    "staging_gold_table": "staging_products",
    "gold_table": DIM_PRODUCTS,
    "is_active": True,
}
PRODUCT_COLUMNS = [
    mapped(DIM_PRODUCTS, "product_id", "is_primary_key"),
    mapped(DIM_PRODUCTS, "list_price", "is_scd_type2", "track_changes"),
]


def make_control_tables(
    spark: SparkSession, *tenant_ids: str, **overrides: dict[str, Any]
) -> ControlTables:
    """Build control tables with active, connected tenants, applying per-tenant ``overrides``."""
    defaults = {"is_active": True, "connection_string": "warehouse.invalid"}
    tenant_rows = [
        {"tenant_id": tenant_id, **defaults, **overrides.get(tenant_id, {})}
        for tenant_id in tenant_ids
    ]
    return ControlTables(
        table(spark, "tenant_info", tenant_rows),
        table(spark, "table_mapping", [PRODUCT_ROUTE]),
        table(spark, "column_mapping", PRODUCT_COLUMNS),
        rules_table(
            spark, ("silver_products", "NOT_NULL", "list_price", None, "ERROR")
        ),
        table(spark, "env_config", []),
    )


def write_product_file(
    lake: Lake, tenant_id: str, *prices: float | None, day: str = DAY
) -> None:
    """Write a product CSV to the landing zone with one product per entry in ``prices``."""
    records = [
        f"{product_id},1,1,{price or ''},Nail,Acme"
        for product_id, price in enumerate(prices)
    ]
    text = "\n".join([",".join(PRODUCTS.names), *records])
    write_landing_file(lake, tenant_id, day, "bronze_products", text)
