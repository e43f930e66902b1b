WITH ${checked_rows},
found AS (
    SELECT rule_no, tenant_id, checked[1] AS found_value, count(*) AS row_count,
        min(ingestion_date) AS first_date
    FROM checked_rows WHERE broken GROUP BY ALL
)
SELECT DISTINCT entity_name, column_name, rule_value, tenant_id, found_value, row_count, first_date,
    kind = 'VARCHAR' AND list_contains(
        list_transform(items, lambda item: lower(item)), lower(trim(found_value, ' '))
    ) AS near_miss
FROM found JOIN valid_rules USING (rule_no) WHERE rule_type = 'ALLOWED_VALUES'
