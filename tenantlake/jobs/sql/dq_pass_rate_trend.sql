WITH ${distinct_results},
daily AS (
    SELECT tenant_id, severity, event_time::DATE AS check_date, count(DISTINCT run_id) AS runs,
        count(*) AS checks, count(*) FILTER (status = 'PASSED') AS passed,
        sum(failed_count)::BIGINT AS failed_total
    FROM results GROUP BY ALL
)
SELECT *, passed / checks AS pass_rate, (
    SELECT sum(w.passed) / sum(w.checks) FROM daily w
    WHERE w.tenant_id = d.tenant_id AND w.severity IS NOT DISTINCT FROM d.severity
        AND w.check_date BETWEEN d.check_date - 6 AND d.check_date
) AS pass_rate_7d
FROM daily d
