SELECT tenant_id, (row_number() OVER (ORDER BY tenant_id))::INTEGER AS entry_no,
    coalesce(connection_string, '') AS sql_server, true AS enabled,
    'dw_' || tenant_id AS database_name
FROM tenant_info WHERE is_active
