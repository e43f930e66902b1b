WITH ${distinct_events},
tenants AS (
    SELECT tenant_id, count(*) FILTER (event_type = 'WORKSPACE_CREATED') AS workspaces_created,
        count(*) FILTER (event_type = 'WAREHOUSE_CREATED') AS warehouses_created,
        count(*) FILTER (outcome = 'SUCCESS') AS successes,
        count(*) FILTER (outcome = 'FAILED') AS failures,
        last(outcome ORDER BY event_time, event_id) FILTER (outcome IS NOT NULL) AS last_outcome,
        max(event_time) FILTER (outcome IS NOT NULL) AS last_outcome_at
    FROM (
        SELECT *, CASE event_type WHEN 'TENANT_PROVISIONING_SUCCESS' THEN 'SUCCESS'
            WHEN 'TENANT_PROVISIONING_FAILED' THEN 'FAILED' END AS outcome
        FROM logged WHERE tenant_id IS NOT NULL
    )
    GROUP BY tenant_id HAVING workspaces_created + warehouses_created + successes + failures > 0
)
SELECT t.*, CASE WHEN r.tenant_id IS NULL THEN if(successes > 0, 'NOT_REGISTERED', 'HALF_PROVISIONED')
    WHEN is_active AND last_outcome = 'FAILED' THEN 'ACTIVE_AFTER_FAILURE' ELSE 'OK' END AS verdict
FROM tenants t LEFT JOIN tenant_info r ON r.tenant_id = t.tenant_id
