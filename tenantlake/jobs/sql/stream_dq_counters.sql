WITH ${checked_rows}
SELECT DISTINCT tenant_id, rule_type, column_name, rule_value, row_count, failed_count,
    if(failed_count = 0, 'PASSED', 'FAILED') AS status
FROM tenant_counts JOIN valid_rules USING (rule_no) WHERE entity = 'silver_orders'
