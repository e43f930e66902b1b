${silver_cells},
written_rules AS MATERIALIZED (
    SELECT *, row_number() OVER () AS rule_no, lower(entity_name) AS entity,
        CASE WHEN rule_type = 'UNIQUE'
            THEN list_transform(string_split(lower(column_name), ','), lambda n: trim(n, ' '))
            ELSE [lower(column_name)] END AS names,
        list_transform(string_split(rule_value, ','), lambda item: trim(item, ' ')) AS items
    FROM data_quality_rules WHERE is_active
),
resolved AS (
    SELECT rule_no, list(place ORDER BY listed_at) AS places, max(kind) AS kind
    FROM (
        SELECT rule_no, entity, unnest(names) AS name, generate_subscripts(names, 1) AS listed_at
        FROM written_rules
    ) LEFT JOIN silver_columns USING (entity, name)
    GROUP BY rule_no HAVING count(place) = count(*)
),
valid_rules AS (
    SELECT *, list_transform(items, lambda item: CASE
        WHEN kind = 'VARCHAR' THEN item
        WHEN kind IN ('INTEGER', 'BIGINT') AND item SIMILAR TO '-?\d+' THEN try_cast(item AS BIGINT)::VARCHAR
        WHEN kind = 'DOUBLE' AND item SIMILAR TO '-?\d+(\.\d+)?' THEN try_cast(item AS DOUBLE)::VARCHAR
        WHEN kind IN ('DATE', 'TIMESTAMP') THEN item
    END) AS allowed
    FROM written_rules JOIN resolved USING (rule_no)
    WHERE rule_type IN ('NOT_NULL', 'UNIQUE')
        OR (rule_type = 'ALLOWED_VALUES' AND rule_value IS NOT NULL)
),
checked_rows AS (
    SELECT rule_no, row_no, tenant_id, ingestion_date, rule_type = 'UNIQUE' AS by_key,
        list_select(texts, places) AS checked,
        CASE rule_type
            WHEN 'NOT_NULL' THEN checked[1] IS NULL
            WHEN 'ALLOWED_VALUES' THEN coalesce(NOT list_contains(allowed, checked[1]), false)
            ELSE false
        END AS broken
    FROM valid_rules JOIN silver_rows USING (entity)
),
tenant_counts AS (
    SELECT rule_no, tenant_id, sum(n)::BIGINT AS row_count, sum(failed)::BIGINT AS failed_count
    FROM (
        SELECT rule_no, tenant_id, count(*) AS n,
            if(by_key, (count(*) > 1)::INT, count(*) FILTER (broken)) AS failed
        FROM checked_rows GROUP BY rule_no, tenant_id, by_key, checked
    )
    GROUP BY ALL
)
