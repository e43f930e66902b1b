WITH ${routed_records},
earlier AS (
    SELECT 'silver_orders' AS silver_table, tenant_id, ingestion_date, count(*) AS held
    FROM silver_orders GROUP BY ALL
    UNION ALL
    SELECT 'silver_products', tenant_id, ingestion_date, count(*) FROM silver_products GROUP BY ALL
)
SELECT silver_table, tenant_id, ingestion_date, count(DISTINCT source_table) AS files,
    count(*) FILTER (is_record) AS rows_read,
    count(DISTINCT coalesce(typed_row, [])) FILTER (is_record) AS rows_written,
    coalesce(max(held), 0) AS rows_replaced
FROM routed
LEFT JOIN typed USING (line_no)
LEFT JOIN earlier USING (silver_table, tenant_id, ingestion_date)
GROUP BY silver_table, tenant_id, ingestion_date
