WITH ${landed_cells}
SELECT tenant_id, ingestion_date, source_table, name AS column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        WHEN count(as_boolean) THEN 'boolean'
        WHEN count(as_date) THEN 'date'
        WHEN count(as_timestamp) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(cell) = count(as_double) AND count(*) FILTER (cell SIMILAR TO '-?0[0-9].*') > 0 AS loses_zeros
FROM lines JOIN cells USING (line_no) WHERE name <> ''
GROUP BY tenant_id, ingestion_date, source_table, name
