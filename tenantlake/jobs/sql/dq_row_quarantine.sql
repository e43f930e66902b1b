WITH ${checked_rows},
breaks AS (
    SELECT row_no, rule_type || ':' || column_name AS label
    FROM checked_rows JOIN valid_rules USING (rule_no)
    WHERE entity = 'silver_orders' AND severity = 'ERROR'
    QUALIFY broken OR (by_key AND count(*) OVER (PARTITION BY rule_no, tenant_id, checked) > 1)
),
labelled AS (
    SELECT row_no, string_agg(DISTINCT label, ';' ORDER BY label) AS failed_rules
    FROM breaks GROUP BY row_no
)
SELECT texts[1]::BIGINT AS order_id, texts[2]::BIGINT AS customer_id,
    texts[3]::BIGINT AS product_id, texts[4]::DATE AS order_date, texts[5]::INTEGER AS qty,
    texts[6]::DOUBLE AS unit_price, texts[7] AS status, texts[8] AS channel,
    texts[9]::INTEGER AS priority, texts[10] AS note, texts[11]::TIMESTAMP AS updated_at,
    tenant_id, texts[13]::TIMESTAMP AS ingestion_timestamp, ingestion_date, failed_rules
FROM silver_rows JOIN labelled USING (row_no)
