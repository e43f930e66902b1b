WITH ${distinct_events}
SELECT run_id, tenant_id, min(event_time) AS first_event_at, max(event_time) AS last_event_at,
    count(*) AS event_count, last(event_type ORDER BY event_time, event_id) AS last_event_type,
    coalesce(sum(duration_seconds) FILTER (duration_seconds >= 0), 0) AS work_seconds,
    CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED'
        WHEN bool_or(
            status = 'SUCCESS' AND event_type IN ('SCD_APPLY', 'TENANT_PROVISIONING_SUCCESS')
        ) THEN 'COMPLETE'
        ELSE 'INCOMPLETE' END AS outcome,
    first(event_type ORDER BY event_time, event_id) FILTER (status = 'FAILED') AS failed_event_type,
    first(message ORDER BY event_time, event_id) FILTER (status = 'FAILED') AS failed_message
FROM logged WHERE run_id IS NOT NULL AND tenant_id IS NOT NULL GROUP BY run_id, tenant_id
