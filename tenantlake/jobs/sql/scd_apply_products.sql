WITH batch AS (SELECT * FROM silver_products),
${merged_today}
SELECT * FROM merged
