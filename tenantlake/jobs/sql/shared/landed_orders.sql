${landed_cells},
order_files AS (
    SELECT DISTINCT tenant_id, folder_date AS ingestion_date
    FROM lines WHERE source_table = 'bronze_orders' AND folder_date IS NOT NULL
),
landed_orders AS (
    SELECT DISTINCT
        max(as_bigint) FILTER (name = 'order_id') AS order_id,
        max(as_bigint) FILTER (name = 'customer_id') AS customer_id,
        max(as_bigint) FILTER (name = 'product_id') AS product_id,
        max(as_date) FILTER (name = 'order_date') AS order_date,
        max(as_int) FILTER (name = 'qty') AS qty,
        max(as_double) FILTER (name = 'unit_price') AS unit_price,
        max(cell) FILTER (name = 'status') AS status,
        max(cell) FILTER (name = 'channel') AS channel,
        max(as_int) FILTER (name = 'priority') AS priority,
        max(cell) FILTER (name = 'note') AS note,
        max(as_timestamp) FILTER (name = 'updated_at') AS updated_at,
        max(cell) FILTER (name = 'promo_code') AS promo_code,
        tenant_id, folder_date AS ingestion_date
    FROM dated_cells WHERE source_table = 'bronze_orders'
    GROUP BY line_no, tenant_id, folder_date
)
