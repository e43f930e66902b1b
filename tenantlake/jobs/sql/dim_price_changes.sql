WITH starts AS (
    SELECT * FROM gold_dim_products WHERE valid_from < valid_to
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_id, valid_from
        ORDER BY category_id DESC, cost_price DESC, list_price DESC
    ) = 1
),
steps AS (
    SELECT *, lag(list_price) OVER history AS old_price, min(valid_from) OVER history AS first_from
    FROM starts WINDOW history AS (PARTITION BY tenant_id, product_id ORDER BY valid_from)
)
SELECT tenant_id, product_id, valid_from AS changed_on, old_price, list_price AS new_price,
    list_price / nullif(old_price, 0) AS price_ratio,
    (valid_from - coalesce(
        lag(valid_from) OVER (PARTITION BY tenant_id, product_id ORDER BY valid_from), first_from
    ))::INTEGER AS days_held
FROM steps WHERE list_price <> old_price
