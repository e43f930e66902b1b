WITH ordered AS (
    SELECT tenant_id, product_id, min(ingestion_date) AS first_ordered, count(*) AS order_rows,
        count(DISTINCT order_id) AS order_count
    FROM silver_orders ANTI JOIN gold_dim_products USING (tenant_id, product_id)
    WHERE product_id IS NOT NULL GROUP BY ALL
),
delivered AS (
    SELECT tenant_id, product_id, min(ingestion_date) AS first_delivered
    FROM silver_products GROUP BY ALL
)
SELECT tenant_id, product_id, if(first_delivered IS NULL, 'UNKNOWN', 'LATE') AS finding,
    first_ordered, first_delivered, order_rows, order_count
FROM ordered LEFT JOIN delivered USING (tenant_id, product_id)
WHERE first_delivered IS NULL OR first_delivered > first_ordered
