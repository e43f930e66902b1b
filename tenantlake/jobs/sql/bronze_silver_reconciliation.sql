WITH ${landed_orders},
in_file AS (SELECT * EXCLUDE (promo_code) FROM landed_orders),
in_silver AS (SELECT * EXCLUDE (ingestion_timestamp) FROM silver_orders),
sides AS (
    SELECT tenant_id, ingestion_date, 'same' AS side FROM (FROM in_file INTERSECT FROM in_silver)
    UNION ALL
    SELECT tenant_id, ingestion_date, 'added' FROM (FROM in_file EXCEPT FROM in_silver)
    UNION ALL
    SELECT tenant_id, ingestion_date, 'removed' FROM (FROM in_silver EXCEPT FROM in_file)
)
SELECT tenant_id, ingestion_date, count(*) FILTER (side = 'same') AS rows_same,
    count(*) FILTER (side = 'added') AS rows_added,
    count(*) FILTER (side = 'removed') AS rows_removed,
    CASE WHEN rows_added + rows_removed = 0 THEN 'IN_SYNC'
        WHEN rows_same + rows_removed = 0 THEN 'NEW_SLICE' ELSE 'RELOAD' END AS verdict
FROM order_files LEFT JOIN sides USING (tenant_id, ingestion_date)
GROUP BY tenant_id, ingestion_date
