SELECT as_of_date, d.* EXCLUDE (ingestion_date, is_active)
FROM (
    SELECT unnest(['2026-01-31', '2026-02-28', '2026-03-31', '2026-04-30'])::DATE AS as_of_date
)
JOIN gold_dim_products d ON valid_from <= as_of_date AND as_of_date < valid_to
QUALIFY row_number() OVER (
    PARTITION BY as_of_date, tenant_id, product_id
    ORDER BY valid_from DESC, category_id DESC, cost_price DESC, list_price DESC,
        product_name DESC, brand DESC, ingestion_date DESC, valid_to DESC
) = 1
