WITH ${distinct_results},
runs AS (
    SELECT run_id, tenant_id, entity_name, count(*) AS checks,
        count(*) FILTER (severity = 'ERROR' AND (failed_count > 0 OR status = 'ERROR'))
            AS blocking_checks,
        count(*) FILTER (severity IS DISTINCT FROM 'ERROR' AND failed_count > 0) AS other_failures,
        blocking_checks = 0 AS allowed, max(event_time) AS checked_at
    FROM results GROUP BY run_id, tenant_id, entity_name
)
SELECT *, row_number() OVER (
    PARTITION BY tenant_id, entity_name ORDER BY checked_at DESC, run_id DESC
) = 1 AS is_latest
FROM runs
