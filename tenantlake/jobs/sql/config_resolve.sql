WITH wanted AS (
    SELECT DISTINCT environment,
        unnest(['LOG_FUNCTION_URL', 'SP_ClientID', 'devops_provisioning_pipeline_id']) AS config_key
    FROM env_config WHERE environment IS NOT NULL
),
candidates AS (
    SELECT environment, config_key, count(DISTINCT nullif(config_value, '')) AS n,
        max(config_value) AS value
    FROM wanted LEFT JOIN env_config USING (environment, config_key) GROUP BY ALL
)
SELECT environment, config_key, CASE WHEN n = 1 THEN value END AS config_value,
    CASE n WHEN 0 THEN 'MISSING' WHEN 1 THEN 'OK' ELSE 'AMBIGUOUS' END AS status
FROM candidates
