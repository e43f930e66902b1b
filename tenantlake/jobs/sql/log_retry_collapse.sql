WITH ${distinct_events},
marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (
        PARTITION BY run_id, tenant_id, event_type, component, details, status, message,
            duration_seconds
        ORDER BY event_time, event_id
    ) + INTERVAL 60 SECOND, true) AS opens
    FROM logged
),
chained AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY run_id, tenant_id, event_type, component, details, status, message,
            duration_seconds
        ORDER BY event_time, event_id
    ) AS chain_no
    FROM marked
)
SELECT max(event_id) FILTER (opens) AS event_id, run_id, tenant_id, event_type, component, details,
    status, message, duration_seconds, min(event_time) AS event_time, count(*) AS attempts,
    max(event_time) AS last_event_time
FROM chained
GROUP BY run_id, tenant_id, event_type, component, details, status, message, duration_seconds,
    chain_no
