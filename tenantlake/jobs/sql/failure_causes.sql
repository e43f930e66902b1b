WITH ${distinct_events},
caused AS (
    SELECT *, trim(regexp_replace(lower(regexp_replace(
        regexp_replace(string_split(message, chr(10))[1], '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g'
    )), ' +', ' ', 'g'), ' ') AS cause
    FROM logged WHERE status = 'FAILED'
)
SELECT event_type, cause, count(*) AS failures, count(DISTINCT tenant_id) AS tenants,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    rank() OVER (PARTITION BY event_type ORDER BY count(*) DESC) AS cause_rank
FROM caused GROUP BY event_type, cause
