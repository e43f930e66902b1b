WITH ${distinct_events}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, tenant_id, event_type, count(*) AS event_count,
    count(*) FILTER (status = 'SUCCESS') AS successes,
    count(*) FILTER (status = 'FAILED') AS failures, failures / event_count AS failure_rate
FROM logged GROUP BY window_start, tenant_id, event_type
