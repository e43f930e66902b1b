WITH ${versioned_orders}
SELECT tenant_id, date_trunc('month', order_date)::DATE AS order_month, category_id,
    count(*) AS order_count, sum(qty)::BIGINT AS units, sum(qty * unit_price) AS revenue,
    sum(qty * cost_price) AS goods_cost
FROM versioned_orders
WHERE order_date IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL
    AND coalesce(status, '') NOT IN ('CANCELLED', 'RETURNED')
GROUP BY ALL
