${declared_values},
typed AS (
    SELECT line_no, list([name, value] ORDER BY name) AS typed_row
    FROM declared_values
    WHERE value IS NOT NULL AND name NOT IN ('', 'tenant_id', 'ingestion_date', 'ingestion_timestamp')
    GROUP BY line_no
),
routed AS (
    SELECT DISTINCT m.silver_table, l.tenant_id, folder_date AS ingestion_date, l.source_table,
        line_no, is_record
    FROM lines l
    JOIN table_mapping m ON m.source_table = l.source_table
        AND coalesce(m.tenant_id, l.tenant_id) = l.tenant_id
    WHERE m.is_active AND m.silver_table IS NOT NULL AND folder_date IS NOT NULL
)
