WITH ${tenant_results},
blocked AS (
    SELECT tenant_id FROM tenant_results
    WHERE entity = 'silver_products' AND severity = 'ERROR'
        AND coalesce(100 * failed_count > row_count, true)
),
gates AS (
    SELECT tenant_id, if(tenant_id IN (FROM blocked), 'BLOCKED', 'PROMOTED') AS gate
    FROM tenant_info WHERE is_active
),
batch AS (
    SELECT p.* FROM silver_products p JOIN gates USING (tenant_id) WHERE gate = 'PROMOTED'
),
${merged_today}
SELECT merged.*, coalesce(gate, 'SKIPPED') AS gate FROM merged LEFT JOIN gates USING (tenant_id)
