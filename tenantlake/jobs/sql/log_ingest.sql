WITH ${distinct_events}
SELECT *, event_time::DATE AS log_date FROM logged
