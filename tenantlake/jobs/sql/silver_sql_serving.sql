WITH ${routed_records},
${silver_cells},
filled AS (
    SELECT silver_table, tenant_id, list_transform(typed_row, lambda pair: pair[1]) AS names
    FROM (
        SELECT DISTINCT silver_table, tenant_id, ingestion_date, typed_row
        FROM routed LEFT JOIN typed USING (line_no) WHERE is_record
    )
    UNION ALL
    SELECT entity, tenant_id, list_filter(names, lambda name, place: texts[place] IS NOT NULL)
    FROM (SELECT *, entity AS silver_table FROM silver_rows)
    ANTI JOIN routed USING (silver_table, tenant_id, ingestion_date)
    JOIN (SELECT entity, list(name ORDER BY place) AS names FROM silver_columns GROUP BY ALL)
        USING (entity)
),
kinds AS (
    SELECT DISTINCT silver_table, name, replace(kind, 'timestamp', 'timestamp_ntz') AS kind
    FROM declared JOIN table_mapping USING (source_table)
)
SELECT 'sales.' || silver_table AS table_name, tenant_id, name AS column_name,
    coalesce(kind, 'string') AS data_type, row_count, count(*) AS value_count
FROM (
    SELECT *, unnest(names) AS name
    FROM (SELECT *, count(*) OVER (PARTITION BY silver_table, tenant_id) AS row_count FROM filled)
)
LEFT JOIN kinds USING (silver_table, name)
WHERE name NOT IN ('tenant_id', 'ingestion_timestamp', 'ingestion_date')
GROUP BY ALL
