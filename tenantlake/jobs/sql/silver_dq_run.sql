-- The time of the check is left out, since it is the time at which the job runs.
WITH ${tenant_results}
SELECT 'test' AS run_id, tenant_id, 'sales.' || entity_name AS entity_name, rule_type, column_name,
    failed_count,
    CASE WHEN failed_count = 0 THEN 'PASSED' WHEN failed_count > 0 THEN 'FAILED' ELSE 'ERROR' END
        AS status,
    severity
FROM tenant_results
