WITH ${bound_mappings}
SELECT DISTINCT tenant_id,
    format('Files/sales/tenant_id={}/ingestion_date=20260506/{}.csv', tenant_id, source_table)
        AS source_path,
    'sales.' || silver_table AS silver_name,
    'dw_' || tenant_id || '.reporting.' || staging_gold_table AS staging_name,
    'dw_' || tenant_id || '.reporting.' || gold_table AS gold_name,
    workspace_id, warehouse_id, connection_string,
    coalesce(workspace_id <> '' AND warehouse_id <> '' AND connection_string <> '', false) AS bound
FROM bound WHERE source_table IS NOT NULL AND silver_table IS NOT NULL
