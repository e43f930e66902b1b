dim AS (SELECT * FROM gold_dim_products),
run AS (SELECT DATE '2026-05-06' AS run_date),
${merged_products}
