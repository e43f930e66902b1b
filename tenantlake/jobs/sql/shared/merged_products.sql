${compared_products},
merged AS (
    SELECT product_id,
        if(overwritten AND 'category_id' IN type1, new_category_id, category_id) AS category_id,
        if(overwritten AND 'cost_price' IN type1, new_cost_price, cost_price) AS cost_price,
        if(overwritten AND 'list_price' IN type1, new_list_price, list_price) AS list_price,
        if(overwritten AND 'product_name' IN type1, new_product_name, product_name) AS product_name,
        if(overwritten AND 'brand' IN type1, new_brand, brand) AS brand,
        tenant_id, ingestion_date, valid_from,
        if(expires, (SELECT run_date FROM run), valid_to) AS valid_to,
        if(expires, false, is_active) AS is_active
    FROM compared
    UNION ALL
    SELECT *, (SELECT run_date FROM run), DATE '9999-12-31', true
    FROM staged
    ANTI JOIN (SELECT * FROM compared WHERE is_active AND NOT expires) USING (tenant_id, product_id)
)
