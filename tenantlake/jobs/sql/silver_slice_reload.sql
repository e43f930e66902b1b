WITH ${landed_products},
loaded AS (
    SELECT * FROM product_files WHERE tenant_id = 'tenant1' AND ingestion_date = DATE '2026-05-05'
),
${reloaded_products}
SELECT * FROM reloaded_products
