WITH ungated AS MATERIALIZED (WITH ${day_audit} FROM audit),
products_after AS MATERIALIZED (WITH ${day_run} FROM reloaded_products),
orders_after AS MATERIALIZED (
    WITH ${landed_orders},
    loaded AS (SELECT * FROM order_files WHERE ingestion_date = DATE '2026-05-06')
    SELECT * FROM silver_orders ANTI JOIN loaded USING (tenant_id, ingestion_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (promo_code), TIMESTAMP '2026-05-06' AS ingestion_timestamp
    FROM landed_orders SEMI JOIN loaded USING (tenant_id, ingestion_date)
),
blocking AS (
    WITH silver_orders AS (FROM orders_after),
    silver_products AS (FROM products_after),
    ${tenant_results}
    SELECT DISTINCT tenant_id, concat(entity_name, ':', rule_type, ':', column_name) AS label
    FROM tenant_results
    WHERE entity IN ('silver_orders', 'silver_products') AND severity = 'ERROR'
        AND coalesce(100 * failed_count > row_count, true)
        AND tenant_id IN (SELECT tenant_id FROM ungated WHERE reason IS NULL)
),
blocked AS (SELECT tenant_id, string_agg(label, ';' ORDER BY label) AS rules FROM blocking GROUP BY ALL)
SELECT tenant_id, if(rules IS NULL, status, 'BLOCKED') AS status,
    if(rules IS NULL, reason, 'QUALITY_GATE') AS reason, rules AS blocking_rules,
    if(rules IS NULL, u.versions_inserted, 0) AS versions_inserted,
    if(rules IS NULL, u.versions_expired, 0) AS versions_expired,
    u.dimension_rows - if(rules IS NULL, 0, u.versions_inserted) AS dimension_rows
FROM ungated u LEFT JOIN blocked USING (tenant_id)
