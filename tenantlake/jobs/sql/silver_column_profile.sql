WITH ${silver_cells},
frequencies AS (
    SELECT entity, tenant_id, name, kind, texts[place] AS value, count(*) AS n
    FROM silver_rows JOIN silver_columns USING (entity)
    WHERE name NOT IN ('tenant_id', 'ingestion_timestamp', 'ingestion_date')
    GROUP BY ALL
)
SELECT entity AS table_name, tenant_id, name AS column_name, sum(n)::BIGINT AS row_count,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_count, count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    (max(length(value)) FILTER (kind = 'VARCHAR'))::INTEGER AS max_length
FROM frequencies GROUP BY entity, tenant_id, name
