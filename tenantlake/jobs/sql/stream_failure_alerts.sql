WITH ${distinct_events},
windowed AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM logged JOIN tenant_info USING (tenant_id) WHERE is_active AND status = 'FAILED'
)
SELECT tenant_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end, tenant_name,
    count(*) AS failures, count(DISTINCT run_id) AS runs, max(event_time) AS last_failure_at
FROM windowed GROUP BY ALL HAVING count(*) >= 2
