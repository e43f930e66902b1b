silver_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM (
        SELECT 'silver_orders' AS entity, tenant_id, ingestion_date, [
            order_id::VARCHAR, customer_id::VARCHAR, product_id::VARCHAR, order_date::VARCHAR,
            qty::VARCHAR, (unit_price + 0)::VARCHAR, status, channel, priority::VARCHAR, note,
            updated_at::VARCHAR, tenant_id, ingestion_timestamp::VARCHAR, ingestion_date::VARCHAR
        ] AS texts
        FROM silver_orders
        UNION ALL
        SELECT 'silver_products', tenant_id, ingestion_date, [
            product_id::VARCHAR, category_id::VARCHAR, (cost_price + 0)::VARCHAR,
            (list_price + 0)::VARCHAR, product_name, brand, tenant_id,
            ingestion_timestamp::VARCHAR, ingestion_date::VARCHAR
        ]
        FROM silver_products
    )
),
silver_columns AS (
    SELECT 'silver_orders' AS entity, column_name AS name, column_type AS kind,
        row_number() OVER () AS place
    FROM (DESCRIBE silver_orders)
    UNION ALL
    SELECT 'silver_products', column_name, column_type, row_number() OVER ()
    FROM (DESCRIBE silver_products)
)
