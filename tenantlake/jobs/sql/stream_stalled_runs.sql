WITH ${distinct_events},
runs AS (
    SELECT run_id, tenant_id, min(event_time) FILTER (event_type = 'BRONZE_TO_SILVER') AS started_at,
        min(event_time) FILTER (
            status = 'FAILED' OR (event_type = 'SCD_APPLY' AND status = 'SUCCESS')
        ) AS ended_at,
        count(*) AS event_count
    FROM logged WHERE run_id IS NOT NULL AND tenant_id IS NOT NULL GROUP BY ALL
)
SELECT run_id, tenant_id, started_at, ended_at,
    if(ended_at IS NULL, 'SILENT', 'OVERDUE') AS verdict, event_count
FROM runs
WHERE coalesce(ended_at, (SELECT max(event_time) FROM logged)) > started_at + INTERVAL 10 MINUTE
