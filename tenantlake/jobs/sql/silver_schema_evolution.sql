WITH ${landed_customers}
SELECT * FROM landed_customers
