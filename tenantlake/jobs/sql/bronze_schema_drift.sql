WITH agreed AS (
    SELECT 'bronze_orders' AS source_table, [
        'order_id', 'customer_id', 'product_id', 'order_date', 'qty', 'unit_price', 'status',
        'channel', 'priority', 'note', 'updated_at'
    ] AS wanted
    UNION ALL
    SELECT 'bronze_products',
        ['product_id', 'category_id', 'cost_price', 'list_price', 'product_name', 'brand']
),
headers AS (
    SELECT DISTINCT tenant_id, ingestion_date, source_table, csv_header, wanted,
        coalesce(string_split(lower(csv_header), ','), []) AS names
    FROM bronze_lines JOIN agreed USING (source_table)
),
placed AS (
    SELECT *, list_position(names, column_name) AS in_file,
        list_position(wanted, column_name) AS in_table
    FROM (SELECT *, unnest(list_distinct(names || wanted)) AS column_name FROM headers)
),
ranked AS (
    SELECT *, in_file + in_table IS NOT NULL
        AND rank() OVER (shared ORDER BY in_file) <> rank() OVER (shared ORDER BY in_table) AS moved,
        column_name IN ('tenant_id', 'ingestion_date', 'ingestion_timestamp') AS reserved
    FROM placed
    WINDOW shared AS (
        PARTITION BY tenant_id, ingestion_date, source_table, csv_header, in_file + in_table IS NULL
    )
)
SELECT DISTINCT * FROM (
    SELECT tenant_id, ingestion_date, source_table, column_name, unnest([
        CASE WHEN in_file IS NULL THEN 'MISSING' END,
        CASE WHEN reserved THEN 'RESERVED' END,
        CASE WHEN in_table IS NULL AND NOT reserved AND column_name <> '' THEN 'EXTRA' END,
        CASE WHEN moved THEN 'MOVED' END,
        CASE WHEN in_table > 0 AND string_split(csv_header, ',')[in_file] <> column_name
            THEN 'CASE' END
    ]) AS drift
    FROM ranked
) WHERE drift IS NOT NULL
