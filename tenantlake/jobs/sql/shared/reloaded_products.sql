reloaded_products AS (
    SELECT * FROM silver_products ANTI JOIN loaded USING (tenant_id, ingestion_date)
    UNION ALL
    SELECT * FROM landed_products SEMI JOIN loaded USING (tenant_id, ingestion_date)
)
