${landed_cells},
product_files AS (
    SELECT DISTINCT tenant_id, folder_date AS ingestion_date
    FROM lines WHERE source_table = 'bronze_products' AND folder_date IS NOT NULL
),
landed_products AS (
    SELECT DISTINCT
        max(as_bigint) FILTER (name = 'product_id') AS product_id,
        max(as_bigint) FILTER (name = 'category_id') AS category_id,
        max(as_double) FILTER (name = 'cost_price') AS cost_price,
        max(as_double) FILTER (name = 'list_price') AS list_price,
        max(cell) FILTER (name = 'product_name') AS product_name,
        max(cell) FILTER (name = 'brand') AS brand,
        tenant_id, TIMESTAMP '2026-05-09' AS ingestion_timestamp, folder_date AS ingestion_date
    FROM dated_cells WHERE source_table = 'bronze_products'
    GROUP BY line_no, tenant_id, folder_date
)
