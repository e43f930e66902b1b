mappings AS (
    SELECT t.tenant_id, load_strategy, watermark_column
    FROM (SELECT tenant_id FROM silver_orders UNION SELECT tenant_id FROM tenant_info) t
    JOIN table_mapping m ON coalesce(m.tenant_id, t.tenant_id) = t.tenant_id
    WHERE m.is_active AND silver_table = 'silver_orders'
    QUALIFY rank() OVER (PARTITION BY t.tenant_id ORDER BY m.tenant_id IS NULL) = 1
),
strategies AS (
    SELECT tenant_id,
        CASE WHEN count(DISTINCT watermark_column) = 1 AND count(*) = count(*) FILTER (
            load_strategy = 'incremental' AND watermark_column
                IN ('order_date', 'updated_at', 'ingestion_timestamp', 'ingestion_date')
        ) THEN max(watermark_column) END AS watermark_column
    FROM mappings GROUP BY tenant_id
)
