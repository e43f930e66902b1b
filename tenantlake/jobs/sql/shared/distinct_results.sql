results AS (SELECT DISTINCT * FROM data_quality_results)
