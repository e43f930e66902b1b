WITH ${distinct_results},
${distinct_events},
blocked AS (
    SELECT run_id, tenant_id, count(*) AS blocking_checks,
        sum(failed_count)::BIGINT AS failed_total, min(event_time) AS first_failed_at
    FROM results WHERE severity = 'ERROR' AND status = 'FAILED' GROUP BY ALL
)
SELECT blocked.*, count(*) AS gold_loads, max(event_time) AS last_loaded_at
FROM blocked JOIN logged USING (run_id, tenant_id)
WHERE event_type IN ('SILVER_TO_GOLD', 'SCD_APPLY') AND status = 'SUCCESS'
    AND event_time > first_failed_at
GROUP BY ALL
