logged AS (SELECT DISTINCT * FROM log_events)
