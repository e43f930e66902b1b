WITH ${day_run}
SELECT * FROM merged
