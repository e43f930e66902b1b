WITH ${distinct_events},
gathered AS (
    SELECT tenant_id, event_type, string_split(details, ',')[2][10:] AS source_table,
        string_split(details, ',')[3][10:] AS target_table, count(*) AS loads,
        count(*) FILTER (status = 'FAILED') AS failures,
        max(event_time) FILTER (status = 'SUCCESS') AS last_success_at,
        list(duration_seconds ORDER BY duration_seconds)
            FILTER (status = 'SUCCESS' AND duration_seconds >= 0) AS durations
    FROM logged WHERE details SIMILAR TO 'warehouse_id: [^,]+, source: [^,]+, target: [^,]+' GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[(len(durations) + 1) // 2] AS median_seconds,
    durations[(95 * len(durations) + 99) // 100] AS p95_seconds
FROM gathered
