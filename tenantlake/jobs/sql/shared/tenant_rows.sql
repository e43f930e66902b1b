tenant_rows AS (
    SELECT 'bronze_lines' AS table_name, tenant_id FROM bronze_lines
    UNION ALL SELECT 'silver_orders', tenant_id FROM silver_orders
    UNION ALL SELECT 'silver_products', tenant_id FROM silver_products
    UNION ALL SELECT 'gold_dim_products', tenant_id FROM gold_dim_products
)
