WITH ${declared_values},
unreadable AS (
    SELECT line_no, arg_min(name, place) AS leftmost
    FROM declared_values WHERE cell IS NOT NULL AND value IS NULL GROUP BY line_no
),
judged AS (
    SELECT *, CASE WHEN folder_date IS NULL THEN 'BAD_FOLDER_DATE'
        WHEN len(fields) <> len(names) THEN 'FIELD_COUNT'
        WHEN leftmost IS NOT NULL THEN 'BAD_VALUE' END AS reason
    FROM lines LEFT JOIN unreadable USING (line_no) WHERE is_record
)
SELECT tenant_id, ingestion_date, source_table, csv_header, csv_line, reason,
    CASE WHEN reason = 'BAD_VALUE' THEN leftmost END AS bad_column, count(*) AS copies
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
