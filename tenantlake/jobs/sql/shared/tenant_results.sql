${checked_rows},
tenant_results AS (
    SELECT t.tenant_id, r.entity, entity_name, rule_type, column_name, severity,
        coalesce(row_count, 0) AS row_count,
        CASE WHEN r.rule_no IN (SELECT rule_no FROM valid_rules)
            THEN coalesce(c.failed_count, 0) END AS failed_count
    FROM tenant_info t
    JOIN written_rules r ON true
    LEFT JOIN tenant_counts c ON c.tenant_id = t.tenant_id AND c.rule_no = r.rule_no
)
