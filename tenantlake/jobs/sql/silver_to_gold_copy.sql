WITH ${bound_mappings},
copies AS (
    SELECT DISTINCT tenant_id, silver_table, staging_gold_table FROM bound
    WHERE silver_table IN ('silver_orders', 'silver_products') AND staging_gold_table IS NOT NULL
),
copied AS (
    SELECT tenant_id, 'silver_orders' AS silver_table, ingestion_date,
        greatest(length(status), length(channel), length(note)) AS longest
    FROM silver_orders
    UNION ALL
    SELECT tenant_id, 'silver_products', ingestion_date,
        greatest(length(product_name), length(brand))
    FROM silver_products
)
SELECT tenant_id, silver_table, staging_gold_table, 'dw_' || tenant_id AS warehouse_name,
    count(ingestion_date) AS staged_rows, count(*) FILTER (longest > 8000) AS truncated_rows,
    min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM copies LEFT JOIN copied USING (tenant_id, silver_table) GROUP BY ALL
