latest_orders AS (
    SELECT *, count(*) OVER same_order AS versions,
        min(ingestion_date) OVER same_order AS first_ingestion_date
    FROM silver_orders WHERE order_id IS NOT NULL
    WINDOW same_order AS (PARTITION BY tenant_id, order_id)
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, order_id
        ORDER BY updated_at DESC, ingestion_date DESC, customer_id DESC, product_id DESC,
            order_date DESC, qty DESC, unit_price DESC, status DESC, channel DESC, priority DESC,
            note DESC, ingestion_timestamp DESC
    ) = 1
)
