inserted AS (
    SELECT * FROM batches
    QUALIFY row_number() OVER (PARTITION BY tenant_id, order_id ORDER BY run_date) = 1
),
newest AS (
    SELECT * FROM batches
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, order_id ORDER BY updated_at DESC, run_date
    ) = 1
),
updated AS (
    SELECT target_column FROM column_mapping
    WHERE is_active AND is_scd_type1 AND target_table = 'gold_fact_orders'
),
upserted_orders AS (
    SELECT tenant_id, order_id,
        if('customer_id' IN (FROM updated), n.customer_id, i.customer_id) AS customer_id,
        if('product_id' IN (FROM updated), n.product_id, i.product_id) AS product_id,
        if('order_date' IN (FROM updated), n.order_date, i.order_date) AS order_date,
        if('qty' IN (FROM updated), n.qty, i.qty) AS qty,
        if('unit_price' IN (FROM updated), n.unit_price, i.unit_price) AS unit_price,
        if('status' IN (FROM updated), n.status, i.status) AS status,
        if('updated_at' IN (FROM updated), n.updated_at, i.updated_at) AS updated_at,
        i.run_date AS date_created, n.run_date AS last_update
    FROM inserted i JOIN newest n USING (tenant_id, order_id)
)
