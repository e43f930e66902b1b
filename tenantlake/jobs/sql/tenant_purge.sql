WITH ${tenant_rows}
SELECT table_name, tenant_id, count(*) AS rows_before,
    count(*) FILTER (deletion_flag IS NOT TRUE) AS rows_after, deletion_flag IS TRUE AS purged
FROM tenant_rows LEFT JOIN tenant_info USING (tenant_id) GROUP BY ALL
