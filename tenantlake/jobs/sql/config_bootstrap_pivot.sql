SELECT environment, max(config_value) FILTER (config_key = 'SP_ClientID') AS sp_client_id,
    max(config_value) FILTER (config_key = 'devops_provisioning_pipeline_id') AS deployment_id
FROM env_config WHERE environment IS NOT NULL GROUP BY environment
