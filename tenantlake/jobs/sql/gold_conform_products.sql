WITH listed AS (
    SELECT * EXCLUDE (ingestion_timestamp), nullif(concat_ws(';',
        CASE WHEN product_id IS NULL THEN 'NULL:product_id' END,
        CASE WHEN category_id IS NULL THEN 'NULL:category_id' END,
        CASE WHEN cost_price IS NULL THEN 'NULL:cost_price' END,
        CASE WHEN list_price IS NULL THEN 'NULL:list_price' END,
        CASE WHEN product_name IS NULL THEN 'NULL:product_name'
            WHEN length(product_name) > 100 THEN 'LENGTH:product_name' END,
        CASE WHEN brand IS NULL THEN 'NULL:brand' WHEN length(brand) > 100 THEN 'LENGTH:brand' END,
        CASE WHEN length(tenant_id) > 50 THEN 'LENGTH:tenant_id' END
    ), '') AS violations
    FROM silver_products
),
judged AS (
    SELECT * EXCLUDE (violations),
        CASE WHEN violations IS NULL THEN 'OK'
            WHEN regexp_matches(violations, 'NULL:|tenant_id') THEN 'REJECTED'
            ELSE 'TRUNCATED' END AS verdict,
        violations
    FROM listed
)
SELECT * REPLACE (
    if(verdict = 'TRUNCATED', product_name[:100], product_name) AS product_name,
    if(verdict = 'TRUNCATED', brand[:100], brand) AS brand
)
FROM judged
