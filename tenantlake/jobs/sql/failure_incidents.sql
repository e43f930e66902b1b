WITH ${distinct_events},
located AS (
    SELECT logged.*, capacity_id FROM logged JOIN tenant_info USING (tenant_id)
    WHERE capacity_id IS NOT NULL
),
marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (
        PARTITION BY capacity_id ORDER BY event_time
    ) + INTERVAL 30 MINUTE, true) AS opens
    FROM located WHERE status = 'FAILED'
),
incidents AS (
    SELECT capacity_id, min(event_time) AS started_at, max(event_time) AS last_failure_at,
        count(*) AS failures, count(DISTINCT tenant_id) AS tenants, count(DISTINCT run_id) AS runs
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY capacity_id ORDER BY event_time) AS incident_no
        FROM marked
    )
    GROUP BY capacity_id, incident_no
)
SELECT *, (
    SELECT min(event_time) FROM located s
    WHERE s.capacity_id = i.capacity_id AND status = 'SUCCESS' AND event_time > last_failure_at
) AS recovered_at
FROM incidents i
