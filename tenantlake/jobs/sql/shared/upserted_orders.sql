batches AS (
    SELECT *,
        if(ingestion_date <= DATE '2026-05-02', DATE '2026-05-03', DATE '2026-05-06') AS run_date
    FROM silver_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, order_id, run_date
        ORDER BY updated_at DESC, ingestion_date DESC, customer_id DESC, product_id DESC,
            order_date DESC, qty DESC, unit_price DESC, status DESC
    ) = 1
),
${upserted_batches}
