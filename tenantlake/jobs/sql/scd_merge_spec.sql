WITH pairs AS (
    SELECT *, source_column || '=' || target_column AS pair FROM column_mapping
    WHERE is_active AND target_table IS NOT NULL AND pair IS NOT NULL
),
carried AS (
    SELECT target_table, target_column || '=' || target_column AS pair
    FROM (SELECT target_table, unnest(['tenant_id', 'ingestion_date']) AS target_column FROM pairs)
    ANTI JOIN pairs USING (target_table, target_column)
)
SELECT target_table,
    string_agg(DISTINCT pair, ', ' ORDER BY pair) FILTER (is_primary_key) AS key_columns,
    string_agg(DISTINCT pair, ', ' ORDER BY pair) FILTER (is_scd_type1) AS type1_set,
    string_agg(DISTINCT pair, ', ' ORDER BY pair) FILTER (is_scd_type1 AND track_changes)
        AS type1_compare,
    string_agg(DISTINCT pair, ', ' ORDER BY pair) FILTER (is_scd_type2 AND track_changes)
        AS type2_compare,
    string_agg(DISTINCT pair, ', ' ORDER BY pair) AS insert_columns,
    key_columns IS NOT NULL AS runnable
FROM (FROM pairs UNION ALL BY NAME FROM carried) GROUP BY target_table
