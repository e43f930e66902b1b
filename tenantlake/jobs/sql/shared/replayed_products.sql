dates AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS step
    FROM (SELECT DISTINCT ingestion_date AS run_date FROM feed)
),
states AS (
    SELECT *, 0::BIGINT AS step FROM gold_dim_products
    UNION ALL BY NAME
    SELECT 0::BIGINT AS step
),
replay AS (
    SELECT * FROM states
    UNION ALL
    SELECT * FROM (
        WITH run AS (SELECT * FROM dates WHERE step = (SELECT max(step) + 1 FROM replay)),
        dim AS (SELECT * EXCLUDE (step) FROM replay WHERE tenant_id IS NOT NULL),
        batch AS (SELECT * FROM feed WHERE ingestion_date = (SELECT run_date FROM run)),
        ${merged_products}
        SELECT merged.*, step FROM run LEFT JOIN merged ON true
    )
)
SELECT * EXCLUDE (step) FROM replay
WHERE step = (SELECT count(*) FROM dates) AND tenant_id IS NOT NULL
