WITH batch AS (SELECT * FROM silver_products),
${staged_products},
pairs AS (
    SELECT tenant_id, product_id, unnest(['product_name', 'brand']) AS column_name,
        unnest([d.product_name, d.brand]) AS old_value,
        unnest([s.product_name, s.brand]) AS new_value
    FROM gold_dim_products d JOIN latest s USING (tenant_id, product_id) WHERE is_active
)
SELECT DISTINCT *,
    lower(rtrim(old_value, ' ')) <> lower(rtrim(coalesce(new_value, '<NULL>'), ' '))
        AS differs_as_text
FROM pairs WHERE old_value IS DISTINCT FROM new_value
