lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_no,
        coalesce(trim(csv_line, ' ') <> '', false) AS is_record,
        CASE WHEN regexp_full_match(ingestion_date, '[0-9]{8}') AND ingestion_date NOT LIKE '0000%'
            THEN try_strptime(ingestion_date, '%Y%m%d')::DATE END AS folder_date,
        coalesce(string_split(lower(csv_header), ','), []) AS names,
        list_transform(
            regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS fields
    FROM bronze_lines
),
texts AS (
    SELECT line_no, name, list_position(names, name) AS place,
        CASE WHEN is_record THEN fields[list_position(names, name)] END AS cell
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM lines)
),
cells AS (
    SELECT *,
        CASE WHEN cell SIMILAR TO '-?[0-9]+' THEN try_cast(cell AS INTEGER) END AS as_int,
        CASE WHEN cell SIMILAR TO '-?[0-9]+' THEN try_cast(cell AS BIGINT) END AS as_bigint,
        CASE WHEN cell SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN try_cast(cell AS DOUBLE) END AS as_double,
        CASE cell WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
        CASE WHEN cell SIMILAR TO '\d{4}-\d\d-\d\d' AND cell NOT LIKE '0000%'
            THEN try_cast(cell AS DATE) END AS as_date,
        CASE WHEN cell SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND cell NOT LIKE '0000%'
            THEN try_cast(cell AS TIMESTAMP) END AS as_timestamp
    FROM texts
),
dated_cells AS (
    SELECT * FROM lines LEFT JOIN cells USING (line_no) WHERE is_record AND folder_date IS NOT NULL
)
