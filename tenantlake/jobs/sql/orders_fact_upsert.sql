WITH ${upserted_orders}
SELECT * FROM upserted_orders
