SELECT alias_name, tenant_id, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY alias_name) AS row_share
FROM (
    SELECT 'bronze_raw' AS alias_name, tenant_id FROM bronze_lines
    UNION ALL SELECT 'sales.silver_orders', tenant_id FROM silver_orders
    UNION ALL SELECT 'sales.silver_products', tenant_id FROM silver_products
    UNION ALL SELECT 'reporting.gold_dim_products', tenant_id FROM gold_dim_products
    UNION ALL SELECT 'control.data_quality_results', tenant_id FROM data_quality_results
)
GROUP BY alias_name, tenant_id
