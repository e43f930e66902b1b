WITH ${order_strategies},
marked AS (
    SELECT o.*, if(watermark_column IS NULL, 'full', 'incremental') AS strategy,
        CASE watermark_column
            WHEN 'order_date' THEN order_date::TIMESTAMP
            WHEN 'updated_at' THEN updated_at
            WHEN 'ingestion_timestamp' THEN ingestion_timestamp
            WHEN 'ingestion_date' THEN ingestion_date::TIMESTAMP
        END AS mark
    FROM silver_orders o JOIN strategies USING (tenant_id)
)
SELECT * EXCLUDE (mark), max(mark) OVER (PARTITION BY tenant_id) AS next_watermark
FROM marked WHERE strategy = 'full' OR mark > TIMESTAMP '2026-05-03'
