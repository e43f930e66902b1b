${landed_cells},
landed_customers AS (
    SELECT DISTINCT
        max(as_bigint) FILTER (name = 'customer_id') AS customer_id,
        max(as_int) FILTER (name = 'site_no') AS site_no,
        max(cell) FILTER (name = 'customer_name') AS customer_name,
        max(cell) FILTER (name = 'email') AS email,
        max(cell) FILTER (name = 'city') AS city,
        max(cell) FILTER (name = 'postal_code') AS postal_code,
        max(cell) FILTER (name = 'segment') AS segment,
        max(as_double) FILTER (name = 'credit_limit') AS credit_limit,
        max(as_boolean) FILTER (name = 'tax_exempt') AS tax_exempt,
        max(as_date) FILTER (name = 'signup_date') AS signup_date,
        max(cell) FILTER (name = 'loyalty_tier') AS loyalty_tier,
        tenant_id, folder_date AS ingestion_date
    FROM dated_cells WHERE source_table = 'bronze_customers'
    GROUP BY line_no, tenant_id, folder_date
)
