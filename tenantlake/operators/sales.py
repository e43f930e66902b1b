"""Current state of orders and products, and sales reports using point-in-time product versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from tenantlake.functions.columns import first_matching_label
from tenantlake.operators.history import attach_version
from tenantlake.operators.keyed import latest_per_key, join_per_key
from tenantlake.schemas import ORDER_FACTS, VERSION_ORDER

ORDER_KEY = ("tenant_id", "order_id")
PRODUCT_KEY = ("tenant_id", "product_id")
PRODUCT_VALUES = ("category_id", "cost_price", "list_price", "product_name", "brand")
UNSOLD_STATUSES = ("CANCELLED", "RETURNED")


def latest_orders(
    silver_orders: DataFrame, select_cols: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return each order's latest version by source timestamp, ignoring stale late arrivals."""
    orders = silver_orders.filter(col("order_id").isNotNull())
    return latest_per_key(
        orders, ORDER_KEY, VERSION_ORDER["silver_orders"], select_cols, **aggregates
    )


def latest_products(silver_products: DataFrame) -> DataFrame:
    """Return each product's most recently ingested row, even if it violates gold constraints."""
    products = silver_products.filter(col("product_id").isNotNull())
    return latest_per_key(products, PRODUCT_KEY, ["ingestion_date"])


def orders_with_products(silver_orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each current order to its product as of the order date, in a ``version`` struct."""
    orders = latest_orders(silver_orders, ORDER_FACTS.names)
    return attach_version(orders, dimension, PRODUCT_KEY, "order_date")


def sales_by_category(orders: DataFrame) -> DataFrame:
    """Aggregate monthly units, revenue and cost per tenant and category.

    ``orders`` is the output of :func:`orders_with_products`.
    """
    sales = orders.filter(
        col("order_date").isNotNull()
        & col("qty").isNotNull()
        & col("unit_price").isNotNull()
        & ~col("status").isin(*UNSOLD_STATUSES).eqNullSafe(True)
    )
    return sales.groupBy(
        "tenant_id",
        trunc("order_date", "month").alias("order_month"),
        col("version.category_id").alias("category_id"),
    ).agg(
        count("*").alias("order_count"),
        F.sum("qty").alias("units"),
        F.sum(col("qty") * col("unit_price")).alias("revenue"),
        F.sum(col("qty") * col("version.cost_price")).alias("goods_cost"),
    )


def orphan_products(
    silver_orders: DataFrame, silver_products: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Find ordered products missing from gold that were never ingested or arrived late.

    A product is late if it was first ingested after its first order was.
    """
    key = list(PRODUCT_KEY)
    gold_keys = dimension.select(*key).distinct()
    unmatched_products = (
        join_per_key(
            silver_orders.filter(col("product_id").isNotNull()),
            gold_keys,
            key,
            "left_anti",
        )
        .groupBy(*key)
        .agg(
            F.min("ingestion_date").alias("first_ordered"),
            count("*").alias("order_rows"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    first_seen = silver_products.groupBy(*key).agg(
        F.min("ingestion_date").alias("first_delivered")
    )
    finding = first_matching_label(
        {
            "UNKNOWN": col("first_delivered").isNull(),
            "LATE": col("first_delivered") > col("first_ordered"),
        }
    )
    return (
        unmatched_products.join(first_seen, key, "left")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .select(
            *key,
            "finding",
            "first_ordered",
            "first_delivered",
            "order_rows",
            "order_count",
        )
    )
