WITH batch AS (SELECT * FROM silver_products ANTI JOIN tenant_info USING (tenant_id)),
${staged_products}
SELECT *, DATE '2026-05-06' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_active,
    'dw_' || tenant_id AS warehouse_name
FROM staged
