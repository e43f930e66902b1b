WITH RECURSIVE feed AS (
    SELECT * FROM silver_products
    WHERE tenant_id IN (SELECT tenant_id FROM tenant_info WHERE is_active)
),
${replayed_products}
