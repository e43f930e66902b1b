WITH ${landed_cells}
SELECT tenant_id, ingestion_date, source_table,
    format('tenant_id={}/ingestion_date={}/{}.csv', tenant_id, ingestion_date, source_table)
        AS file_path,
    count(*) FILTER (is_record) AS record_count,
    coalesce(sum(strlen(csv_line)) FILTER (is_record), 0)::BIGINT AS record_bytes
FROM lines GROUP BY tenant_id, ingestion_date, source_table
