-- SQL can't evaluate stored text, so the mapping's expressions are written out here.
WITH batch AS (SELECT * FROM silver_products WHERE product_id IS NOT NULL),
${staged_products},
usable AS (
    SELECT target_column FROM column_mapping
    WHERE is_active AND target_table = 'gold_dim_catalog'
        AND coalesce(nullif(trim(transformation_logic), ''), source_column) IS NOT NULL
)
SELECT tenant_id,
    CASE WHEN 'product_key' IN (FROM usable) THEN product_id END AS product_key,
    CASE WHEN 'display_name' IN (FROM usable) THEN lower(trim(product_name, ' ')) END
        AS display_name,
    CASE WHEN 'brand_name' IN (FROM usable)
        THEN coalesce(nullif(trim(brand, ' '), ''), 'Own brand(s)') END AS brand_name,
    CASE WHEN 'category_key' IN (FROM usable) THEN category_id END AS category_key,
    CASE WHEN 'unit_margin' IN (FROM usable) THEN list_price - cost_price END AS unit_margin,
    CASE WHEN 'price_band' NOT IN (FROM usable) THEN NULL
        WHEN list_price >= 100 THEN 'HIGH' WHEN list_price >= 10 THEN 'MID'
        WHEN list_price IS NOT NULL THEN 'LOW' END AS price_band,
    ingestion_date
FROM latest
