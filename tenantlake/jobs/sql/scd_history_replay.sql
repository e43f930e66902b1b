WITH RECURSIVE feed AS (SELECT * FROM silver_products),
${replayed_products}
