WITH batch AS (SELECT * FROM silver_products WHERE product_id IS NOT NULL),
${staged_products},
products AS (
    SELECT tenant_id, count(fit) > 0 AS in_silver, count(is_active) AS active_rows,
        bool_and(coalesce(
            s.category_id = d.category_id AND s.cost_price = d.cost_price
                AND s.list_price = d.list_price AND s.product_name = d.product_name
                AND s.brand = d.brand,
            false
        )) AS same
    FROM latest s
    FULL JOIN (SELECT * FROM gold_dim_products WHERE is_active) d USING (tenant_id, product_id)
    GROUP BY tenant_id, product_id
)
SELECT tenant_id, count(*) FILTER (same) AS in_sync,
    count(*) FILTER (in_silver AND active_rows > 0 AND NOT same) AS differing,
    count(*) FILTER (active_rows = 0) AS only_silver, count(*) FILTER (NOT in_silver) AS only_gold,
    count(*) FILTER (active_rows > 1) AS multi_active
FROM products GROUP BY tenant_id
