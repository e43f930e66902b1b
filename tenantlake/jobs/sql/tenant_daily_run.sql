WITH ${day_run}
SELECT * FROM merged WHERE tenant_id = 'tenant1'
