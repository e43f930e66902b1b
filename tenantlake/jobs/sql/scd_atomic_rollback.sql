WITH rolled_back AS (
    WITH batch AS (SELECT * FROM silver_products),
    ${staged_products}
    SELECT tenant_id FROM latest WHERE NOT fit
),
batch AS (SELECT * FROM silver_products ANTI JOIN rolled_back USING (tenant_id)),
${merged_today}
SELECT *, if(tenant_id IN (FROM rolled_back), 'ROLLED_BACK', 'COMMITTED') AS outcome FROM merged
