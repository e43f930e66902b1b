WITH listed AS (
    SELECT tenant_id, lower(table_name) AS table_name, lower(column_name) AS column_name,
        string_agg(DISTINCT kind, '|' ORDER BY kind) AS kind
    FROM (
        SELECT *, replace(lower(data_type), ' ', '') AS kind
        FROM (FROM warehouse_columns UNION ALL BY NAME FROM warehouse_definition)
    )
    GROUP BY ALL
),
wanted AS (
    SELECT t.tenant_id, table_name, column_name, kind AS wanted_type, true AS is_wanted
    FROM tenant_info t JOIN listed l ON t.is_active AND l.tenant_id IS NULL
),
held AS (
    SELECT * EXCLUDE (kind), kind AS actual_type, true AS is_held
    FROM listed SEMI JOIN wanted USING (tenant_id, table_name)
)
SELECT tenant_id, table_name, column_name,
    CASE WHEN count(is_held) OVER (PARTITION BY tenant_id, table_name) = 0 THEN 'MISSING_TABLE'
        WHEN is_held IS NULL THEN 'MISSING_COLUMN'
        WHEN is_wanted IS NULL THEN 'EXTRA_COLUMN'
        WHEN wanted_type IS DISTINCT FROM actual_type THEN 'OTHER_TYPE' END AS drift,
    wanted_type, actual_type
FROM wanted FULL JOIN held USING (tenant_id, table_name, column_name)
QUALIFY drift IS NOT NULL
