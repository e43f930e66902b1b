${day_run},
held AS (
    SELECT tenant_id, count(*) AS rows_before, count(*) FILTER (expires) AS expired
    FROM compared GROUP BY ALL
),
holds AS (SELECT tenant_id, count(*) AS rows_after FROM merged GROUP BY ALL),
audit AS (
    SELECT tenant_id, if(reason IS NULL, 'SUCCESS', 'FAILED') AS status, reason,
        coalesce(rows_after, 0) - coalesce(rows_before, 0) AS versions_inserted,
        coalesce(expired, 0) AS versions_expired, coalesce(rows_after, 0) AS dimension_rows
    FROM outcomes LEFT JOIN held USING (tenant_id) LEFT JOIN holds USING (tenant_id)
)
