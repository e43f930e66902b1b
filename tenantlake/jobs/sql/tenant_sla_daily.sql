WITH ${distinct_events}
SELECT tenant_id, event_time::DATE AS log_date, count(*) AS event_count,
    count(*) FILTER (status = 'FAILED') AS failed_events,
    failed_events / event_count AS failure_rate, count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (status = 'FAILED') AS failed_runs,
    sum(duration_seconds) FILTER (duration_seconds >= 0) AS total_seconds,
    max(duration_seconds) FILTER (duration_seconds >= 0) AS max_seconds
FROM logged GROUP BY tenant_id, log_date
