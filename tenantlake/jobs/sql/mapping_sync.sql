-- The version is left out: any text will do that is equal exactly for equal copies.
WITH ${bound_mappings}
SELECT DISTINCT tenant_id, c.* EXCLUDE (is_active)
FROM bound JOIN column_mapping c ON c.table_map_id = bound.table_map_id WHERE c.is_active
