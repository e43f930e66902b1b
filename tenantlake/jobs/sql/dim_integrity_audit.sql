WITH placed AS (
    SELECT *, CASE WHEN valid_from < valid_to THEN max(valid_to) OVER (
        PARTITION BY tenant_id, product_id, valid_from < valid_to ORDER BY valid_from, valid_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) END AS covered_until
    FROM gold_dim_products
)
SELECT tenant_id, product_id, count(*) AS versions, count(*) FILTER (is_active) AS active_rows,
    count(*) FILTER (coalesce(valid_to < valid_from, true)) AS bad_intervals,
    count(*) FILTER ((is_active IS TRUE) <> ((valid_to = DATE '9999-12-31') IS TRUE))
        AS flag_mismatches,
    count(*) FILTER (valid_from > covered_until) AS gap_count,
    count(*) FILTER (valid_from < covered_until) AS overlap_count
FROM placed GROUP BY tenant_id, product_id
HAVING active_rows <> 1 OR bad_intervals + flag_mismatches + gap_count + overlap_count > 0
