"""Jobs for the product dimension's SCD history and the sales reports that depend on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenantlake.jobs.workspace import working_lake
from tenantlake.operators import history, sales
from tenantlake.operators.sales import ORDER_KEY, PRODUCT_KEY, PRODUCT_VALUES
from tenantlake.plans.gold_load import repair_history
from tenantlake.schemas import DIM_PRODUCTS
from tenantlake.sources.inputs import Inputs

MONTH_ENDS = (
    date(2026, 1, 31),
    date(2026, 2, 28),
    date(2026, 3, 31),
    date(2026, 4, 30),
)


def dim_products_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return a point-in-time snapshot of the product dimension for each date in ``days``."""
    versions = history.get_versions_as_of(
        Inputs(spark, data_dir)[DIM_PRODUCTS], PRODUCT_KEY, days
    )
    return versions.drop("ingestion_date", "is_active")


def dim_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with multiple or no current rows, gaps, overlaps or invalid intervals."""
    return history.audit_history(Inputs(spark, data_dir)[DIM_PRODUCTS], PRODUCT_KEY)


def dim_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the dimension with contiguous versions and one current row per product."""
    with working_lake(spark, **Inputs(spark, data_dir).tables(DIM_PRODUCTS)) as lake:
        repair_history(lake, DIM_PRODUCTS, PRODUCT_KEY, PRODUCT_VALUES)
        return lake.dimension(DIM_PRODUCTS).read()


def dim_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each list price change, its size and how long the previous price was in effect."""
    return history.get_price_changes(
        Inputs(spark, data_dir)[DIM_PRODUCTS], PRODUCT_KEY, "list_price"
    )


def orders_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the product version valid on its order date (as-of join)."""
    inputs = Inputs(spark, data_dir)
    order_cols = ("product_id", "order_date", "qty", "unit_price")
    product_cols = (
        "category_id",
        "cost_price",
        "list_price",
        "product_name",
        "valid_from",
    )
    orders = sales.orders_with_products(inputs["silver_orders"], inputs[DIM_PRODUCTS])
    return orders.select(
        *ORDER_KEY, *order_cols, *(f"version.{name}" for name in product_cols)
    )


def tenant_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue and cost by category, using product values as of the order date."""
    inputs = Inputs(spark, data_dir)
    orders = sales.orders_with_products(inputs["silver_orders"], inputs[DIM_PRODUCTS])
    return sales.sales_by_category(orders)
