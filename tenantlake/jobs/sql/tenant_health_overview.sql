WITH ${distinct_events},
${distinct_results},
health AS (
    SELECT tenant_id,
        (SELECT max(ingestion_date) FROM silver_orders WHERE tenant_id = t.tenant_id) AS orders_date,
        (SELECT max(ingestion_date) FROM silver_products WHERE tenant_id = t.tenant_id)
            AS products_date,
        (SELECT max(ingestion_date) FROM gold_dim_products WHERE tenant_id = t.tenant_id)
            AS gold_date,
        (SELECT max(event_time) FROM logged WHERE tenant_id = t.tenant_id
            AND event_type = 'SCD_APPLY' AND status = 'SUCCESS') AS last_merge_at,
        (SELECT count(*) FROM logged WHERE tenant_id = t.tenant_id
            AND status = 'FAILED' AND event_time >= TIMESTAMP '2026-04-24') AS recent_failures,
        (SELECT last(run_id ORDER BY event_time, run_id) FROM results
            WHERE tenant_id = t.tenant_id) AS last_dq_run
    FROM tenant_info t WHERE is_active
)
SELECT tenant_id, orders_date, products_date, gold_date,
    (products_date - gold_date)::INTEGER AS gold_lag_days, last_merge_at, recent_failures,
    last_dq_run,
    (SELECT count(*) FROM results WHERE tenant_id = h.tenant_id AND run_id = h.last_dq_run
        AND status = 'FAILED') AS last_dq_failures
FROM health h
