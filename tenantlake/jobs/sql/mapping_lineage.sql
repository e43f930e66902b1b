WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (
        SELECT unnest([source_table, silver_table, staging_gold_table]) AS upstream,
            unnest([silver_table, staging_gold_table, gold_table]) AS downstream
        FROM table_mapping WHERE is_active
        UNION ALL
        SELECT source_table, target_table FROM column_mapping WHERE is_active
    ) WHERE upstream IS NOT NULL AND downstream IS NOT NULL
),
chains AS (
    SELECT *, 1 AS hops FROM links
    UNION
    SELECT c.upstream, l.downstream, hops + 1
    FROM chains c JOIN links l ON l.upstream = c.downstream
    WHERE hops < (SELECT count(*) FROM links)
)
SELECT upstream AS upstream_table, downstream AS downstream_table, min(hops) AS hops
FROM chains GROUP BY ALL
