WITH ${landed_orders}
SELECT * EXCLUDE (ingestion_date), TIMESTAMP '2026-05-09' AS ingestion_timestamp, ingestion_date
FROM landed_orders
UNION ALL BY NAME
SELECT * FROM silver_orders ANTI JOIN order_files USING (tenant_id, ingestion_date)
