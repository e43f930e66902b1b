WITH ${checked_rows},
listed AS (
    SELECT entity_name, column_name, min(rule_no) AS rule_no
    FROM valid_rules WHERE rule_type = 'UNIQUE' GROUP BY ALL
)
SELECT entity_name, column_name, tenant_id,
    array_to_string(list_transform(checked, lambda v: coalesce(v, '<NULL>')), '|') AS key_text,
    count(*) AS row_count, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM checked_rows JOIN listed USING (rule_no)
GROUP BY entity_name, column_name, tenant_id, checked HAVING count(*) > 1
