WITH ${versioned_orders}
SELECT * EXCLUDE (status) FROM versioned_orders
