WITH batch AS (SELECT * FROM silver_products),
dim AS (SELECT * FROM gold_dim_products),
${compared_products},
held AS (
    SELECT tenant_id, product_id,
        list_sort(list_distinct(flatten(list(list_intersect(differing, type2_tracked))))) AS changed
    FROM compared WHERE is_active GROUP BY ALL
)
SELECT staged.*, if(changed IS NULL, 'New', 'Changed') AS change_type,
    array_to_string(changed, ',') AS changed_columns
FROM staged LEFT JOIN held USING (tenant_id, product_id)
WHERE changed IS NULL OR len(changed) > 0
