${latest_orders},
version_of_day AS (
    SELECT o.*, category_id, cost_price, list_price, product_name, valid_from
    FROM (SELECT DISTINCT tenant_id, product_id, order_date FROM latest_orders) o
    JOIN gold_dim_products d ON d.tenant_id = o.tenant_id AND d.product_id = o.product_id
        AND valid_from <= order_date AND order_date < valid_to
    QUALIFY row_number() OVER (
        PARTITION BY o.tenant_id, o.product_id, order_date
        ORDER BY valid_from DESC, category_id DESC, cost_price DESC, list_price DESC,
            product_name DESC
    ) = 1
),
versioned_orders AS (
    SELECT tenant_id, order_id, product_id, order_date, qty, unit_price,
        category_id, cost_price, list_price, product_name, valid_from, status
    FROM latest_orders LEFT JOIN version_of_day USING (tenant_id, product_id, order_date)
)
