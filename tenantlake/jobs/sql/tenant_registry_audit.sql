WITH ${tenant_rows},
tenants AS (
    SELECT *, coalesce(n, 0) AS data_rows, t.tenant_id IS NOT NULL AS registered
    FROM tenant_info t
    FULL JOIN (SELECT tenant_id, count(*) AS n FROM tenant_rows GROUP BY ALL) USING (tenant_id)
),
found AS (
    SELECT tenant_id, data_rows, [
        CASE WHEN NOT registered THEN 'UNREGISTERED' END,
        CASE WHEN registered AND is_active IS NOT TRUE AND n > 0 THEN 'INACTIVE_WITH_DATA' END,
        CASE WHEN is_active AND data_rows = 0 THEN 'NO_DATA' END,
        CASE WHEN is_active AND deletion_flag THEN 'ACTIVE_BUT_DELETED' END,
        CASE WHEN is_active AND coalesce(connection_string, '') = '' THEN 'NO_CONNECTION' END,
        CASE WHEN EXISTS (
            FROM tenant_info o WHERE o.tenant_id <> t.tenant_id AND o.warehouse_id = t.warehouse_id
        ) THEN 'SHARED_WAREHOUSE' END,
        CASE WHEN registered AND EXISTS (
            FROM tenant_info o
            WHERE o.tenant_id <> t.tenant_id AND lower(o.tenant_id) = lower(t.tenant_id)
        ) THEN 'CASE_CLASH' END
    ] AS findings
    FROM tenants t
)
SELECT * FROM (SELECT tenant_id, unnest(findings) AS finding, data_rows FROM found)
WHERE finding IS NOT NULL
