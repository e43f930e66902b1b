bound AS (
    SELECT t.tenant_id, t.workspace_id, t.warehouse_id, t.connection_string,
        m.* EXCLUDE (tenant_id), m.tenant_id AS scope
    FROM tenant_info t JOIN table_mapping m ON coalesce(m.tenant_id, t.tenant_id) = t.tenant_id
    WHERE t.is_active AND m.is_active
)
