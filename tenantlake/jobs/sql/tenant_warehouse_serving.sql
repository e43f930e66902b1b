-- The location and the SQL schema are left out, since their spelling is the library's choice.
WITH batch AS (SELECT * FROM silver_products),
${merged_today},
${upserted_orders},
versions AS (
    SELECT tenant_id, count(*) AS stored, count(*) FILTER (is_active) AS active
    FROM merged GROUP BY ALL
),
orders AS (
    SELECT tenant_id, count(*) AS stored, count(is_active) AS matching
    FROM upserted_orders
    LEFT JOIN (SELECT DISTINCT tenant_id, product_id, is_active FROM merged WHERE is_active)
        USING (tenant_id, product_id)
    GROUP BY ALL
)
SELECT tenant_id, 'dw_' || tenant_id AS warehouse_name,
    coalesce(versions.stored, 0) AS dimension_rows, coalesce(active, 0) AS active_rows,
    coalesce(orders.stored, 0) AS fact_rows, coalesce(matching, 0) AS matched_orders
FROM tenant_info LEFT JOIN versions USING (tenant_id) LEFT JOIN orders USING (tenant_id)
WHERE tenant_info.is_active
