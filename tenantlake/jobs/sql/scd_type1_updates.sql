WITH batch AS (SELECT * FROM silver_products),
dim AS (SELECT * FROM gold_dim_products),
${compared_products}
SELECT tenant_id, product_id, valid_from, product_name AS old_product_name,
    if('product_name' IN type1, new_product_name, product_name) AS new_product_name,
    brand AS old_brand, if('brand' IN type1, new_brand, brand) AS new_brand
FROM compared WHERE overwritten
