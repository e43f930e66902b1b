WITH active AS (
    SELECT *, upper(regexp_replace(transformation_logic, '''[^'']*''', ' ', 'g')) AS code
    FROM column_mapping WHERE is_active
),
found AS (
    SELECT 'table_mapping' AS mapping_table, table_map_id AS map_id, [
        CASE WHEN len(list_filter(
            [source_table, silver_table, staging_gold_table, gold_table],
            lambda name: name SIMILAR TO '[A-Za-z]\w*'
        )) < 4 THEN 'BAD_NAME' END,
        CASE WHEN load_strategy = 'incremental' AND watermark_column IS NULL THEN 'NO_WATERMARK' END
    ] AS violations
    FROM table_mapping
    UNION ALL
    SELECT 'column_mapping', column_map_id, [
        CASE WHEN len(list_filter(
            [source_table, source_column, target_table, target_column],
            lambda name: name SIMILAR TO '[A-Za-z]\w*'
        )) < 4 THEN 'BAD_NAME' END,
        CASE WHEN NOT EXISTS (FROM table_mapping t WHERE t.table_map_id = c.table_map_id)
            THEN 'ORPHAN' END,
        CASE WHEN is_scd_type1 AND is_scd_type2 THEN 'BOTH_TYPES' END,
        CASE WHEN NOT EXISTS (
            FROM active o WHERE o.target_table = c.target_table AND o.is_primary_key
        ) THEN 'NO_KEY' END,
        CASE WHEN EXISTS (
            FROM active o WHERE o.target_table = c.target_table
                AND o.target_column = c.target_column AND o.column_map_id <> c.column_map_id
        ) THEN 'DUPLICATE_TARGET' END,
        CASE WHEN regexp_matches(code, ';|\bSELECT\b') OR NOT list_has_all(
            ['UPPER', 'LOWER', 'TRIM', 'COALESCE', 'NULLIF', 'ROUND', 'CONCAT', 'CAST'],
            regexp_extract_all(code, '(\w+)\(', 1)
        ) THEN 'UNSAFE_EXPRESSION' END
    ]
    FROM active c
)
SELECT DISTINCT * FROM (SELECT mapping_table, map_id, unnest(violations) AS violation FROM found)
WHERE violation IS NOT NULL
