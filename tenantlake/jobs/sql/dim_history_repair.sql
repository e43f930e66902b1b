WITH starts AS (
    SELECT * FROM gold_dim_products WHERE valid_from <> DATE '9999-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_id, valid_from
        ORDER BY valid_to DESC, category_id DESC, cost_price DESC, list_price DESC,
            product_name DESC, brand DESC, ingestion_date DESC
    ) = 1
),
changes AS (
    SELECT * FROM starts
    QUALIFY (category_id, cost_price, list_price, product_name, brand) IS DISTINCT FROM
        lag((category_id, cost_price, list_price, product_name, brand))
            OVER (PARTITION BY tenant_id, product_id ORDER BY valid_from)
)
SELECT * REPLACE (
    lead(valid_from, 1, DATE '9999-12-31') OVER history AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_active
)
FROM changes WINDOW history AS (PARTITION BY tenant_id, product_id ORDER BY valid_from)
