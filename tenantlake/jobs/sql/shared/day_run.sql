${landed_products},
${bound_mappings},
missing AS (
    SELECT tenant_id FROM bound
    ANTI JOIN (SELECT * FROM bronze_lines WHERE ingestion_date = '20260506')
        USING (tenant_id, source_table)
    WHERE source_table IS NOT NULL
),
outcomes AS (
    SELECT tenant_id,
        CASE WHEN coalesce(connection_string, '') = '' THEN 'NO_CONNECTION'
            WHEN tenant_id IN (SELECT tenant_id FROM missing) THEN 'MISSING_FILE' END AS reason
    FROM tenant_info WHERE is_active
),
loaded AS (SELECT * FROM product_files WHERE ingestion_date = DATE '2026-05-06'),
${reloaded_products},
batch AS (
    SELECT * FROM reloaded_products
    WHERE tenant_id IN (SELECT tenant_id FROM outcomes WHERE reason IS NULL)
),
${merged_today}
