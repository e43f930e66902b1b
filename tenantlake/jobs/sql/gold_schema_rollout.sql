WITH ordered AS (
    SELECT tenant_id, (row_number() OVER (ORDER BY tenant_id))::INTEGER AS rollout_order,
        coalesce(connection_string, '') = '' AS fails
    FROM tenant_info WHERE is_active
),
judged AS (
    SELECT *, CASE sign(rollout_order - (SELECT min(rollout_order) FROM ordered WHERE fails))
        WHEN 0 THEN 'FAILED' WHEN 1 THEN 'SKIPPED' ELSE 'DEPLOYED' END AS status
    FROM ordered
)
SELECT tenant_id, rollout_order, 'dw_' || tenant_id AS database_name, status,
    count(product_id) AS dimension_rows, status = 'DEPLOYED' AS has_new_column
FROM judged LEFT JOIN gold_dim_products USING (tenant_id) GROUP BY ALL
