WITH ${distinct_results},
placed AS (
    SELECT *, row_number() OVER series AS place, lead(event_time) OVER series AS next_at
    FROM results
    WINDOW series AS (
        PARTITION BY tenant_id, entity_name, rule_type, column_name
        ORDER BY event_time, run_id, failed_count, status, severity NULLS FIRST
    )
),
islands AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY tenant_id, entity_name, rule_type, column_name ORDER BY place
    ) AS island
    FROM placed WHERE status = 'FAILED'
)
SELECT tenant_id, entity_name, rule_type, column_name,
    row_number() OVER (PARTITION BY tenant_id, entity_name, rule_type, column_name ORDER BY island)
        AS streak_no,
    min(event_time) AS started_at, max(event_time) AS last_failed_at, count(*) AS failed_checks,
    max(failed_count) AS peak_failed_count, last(next_at ORDER BY place) AS recovered_at
FROM islands GROUP BY tenant_id, entity_name, rule_type, column_name, island
