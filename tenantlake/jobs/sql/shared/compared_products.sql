${staged_products},
roles AS (
    SELECT coalesce(list(target_column) FILTER (is_scd_type1), []) AS type1,
        coalesce(list(target_column) FILTER (is_scd_type1 AND track_changes), []) AS type1_tracked,
        coalesce(list(target_column) FILTER (is_scd_type2 AND track_changes), []) AS type2_tracked
    FROM column_mapping WHERE is_active AND target_table = 'gold_dim_products'
),
paired AS (
    SELECT d.*, roles.*,
        s.category_id AS new_category_id, s.cost_price AS new_cost_price,
        s.list_price AS new_list_price, s.product_name AS new_product_name, s.brand AS new_brand,
        list_filter([
            CASE WHEN d.category_id <> s.category_id THEN 'category_id' END,
            CASE WHEN d.cost_price <> s.cost_price THEN 'cost_price' END,
            CASE WHEN d.list_price <> s.list_price THEN 'list_price' END,
            CASE WHEN d.product_name <> s.product_name THEN 'product_name' END,
            CASE WHEN d.brand <> s.brand THEN 'brand' END
        ], lambda name: name IS NOT NULL) AS differing
    FROM dim d
    LEFT JOIN staged s ON d.tenant_id = s.tenant_id AND if(d.is_active, d.product_id, NULL) = s.product_id
    JOIN roles ON true
),
compared AS (
    SELECT *, NOT expires AND list_has_any(differing, type1_tracked) AS overwritten
    FROM (
        SELECT *, is_active IS TRUE AND bool_or(list_has_any(differing, type2_tracked))
            OVER (PARTITION BY tenant_id, product_id) AS expires
        FROM paired
    )
)
