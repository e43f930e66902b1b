WITH ${bound_mappings},
expected AS (
    SELECT DISTINCT tenant_id, source_table,
        unnest(['20260506', '20260507', '20260508']) AS ingestion_date
    FROM bound WHERE source_table IS NOT NULL
),
arrived AS (
    SELECT tenant_id, source_table, strptime(ingestion_date, '%Y%m%d')::DATE AS ingestion_date,
        max(landed_at) AS landed_at, count(*) FILTER (trim(csv_line, ' ') <> '') AS record_count
    FROM expected LEFT JOIN bronze_lines USING (tenant_id, source_table, ingestion_date)
    GROUP BY ALL
)
SELECT *, CASE WHEN landed_at IS NULL THEN 'MISSING' WHEN record_count = 0 THEN 'EMPTY'
    WHEN landed_at::DATE > ingestion_date THEN 'LATE' ELSE 'ON_TIME' END AS status
FROM arrived
