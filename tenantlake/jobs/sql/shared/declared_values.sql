${landed_cells},
declared AS (
    SELECT unnest(sources) AS source_table, name, kind
    FROM (
        SELECT sources, unnest(names) AS name, kind
        FROM (VALUES
            (['bronze_orders'], ['order_id', 'customer_id', 'product_id'], 'bigint'),
            (['bronze_orders'], ['qty', 'priority'], 'int'),
            (['bronze_orders'], ['unit_price'], 'double'),
            (['bronze_orders'], ['order_date'], 'date'),
            (['bronze_orders'], ['updated_at'], 'timestamp'),
            (['bronze_products'], ['product_id', 'category_id'], 'bigint'),
            (['bronze_products'], ['cost_price', 'list_price'], 'double'),
            (['bronze_customers', 'bronze_trade_customers'], ['customer_id'], 'bigint'),
            (['bronze_customers', 'bronze_trade_customers'], ['site_no'], 'int'),
            (['bronze_customers', 'bronze_trade_customers'], ['credit_limit'], 'double'),
            (['bronze_customers', 'bronze_trade_customers'], ['tax_exempt'], 'boolean'),
            (['bronze_customers', 'bronze_trade_customers'], ['signup_date'], 'date'),
            (['bronze_stores'], ['store_id'], 'bigint'),
            (['bronze_stores'], ['floor_area'], 'double')
        ) AS v (sources, names, kind)
    )
),
declared_values AS (
    SELECT line_no, name, place, cell,
        CASE kind
            WHEN 'int' THEN as_int::VARCHAR
            WHEN 'bigint' THEN as_bigint::VARCHAR
            WHEN 'double' THEN (as_double + 0)::VARCHAR
            WHEN 'boolean' THEN as_boolean::VARCHAR
            WHEN 'date' THEN as_date::VARCHAR
            WHEN 'timestamp' THEN as_timestamp::VARCHAR
            ELSE cell
        END AS value
    FROM lines JOIN cells USING (line_no) LEFT JOIN declared USING (source_table, name)
)
