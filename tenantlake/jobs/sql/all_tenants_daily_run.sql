WITH ${day_audit}
SELECT * FROM audit
