WITH ${checked_rows},
slice_counts AS (
    SELECT rule_no, tenant_id, ingestion_date, sum(n)::BIGINT AS row_count,
        sum(failed)::BIGINT AS failed_count
    FROM (
        SELECT rule_no, tenant_id, ingestion_date, count(*) AS n,
            if(by_key, (count(*) > 1)::INT, count(*) FILTER (broken)) AS failed
        FROM checked_rows GROUP BY rule_no, tenant_id, ingestion_date, by_key, checked
    )
    GROUP BY ALL
)
SELECT DISTINCT tenant_id, ingestion_date, entity_name, rule_type, column_name, rule_value,
    severity, row_count, failed_count, if(failed_count = 0, 'PASSED', 'FAILED') AS status
FROM slice_counts JOIN valid_rules USING (rule_no)
