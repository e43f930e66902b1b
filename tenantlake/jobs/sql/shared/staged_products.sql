latest AS (
    SELECT *,
        coalesce(
            product_id IS NOT NULL AND category_id IS NOT NULL
                AND cost_price IS NOT NULL AND list_price IS NOT NULL
                AND length(product_name) <= 100 AND length(brand) <= 100
                AND length(tenant_id) <= 50,
            false
        ) AS fit
    FROM batch
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_id
        ORDER BY ingestion_date DESC, category_id DESC, cost_price DESC, list_price DESC,
            product_name DESC, brand DESC, ingestion_timestamp DESC
    ) = 1
),
staged AS (SELECT * EXCLUDE (fit, ingestion_timestamp) FROM latest WHERE fit)
