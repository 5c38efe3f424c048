-- Customers upserted from a stream equal silver customers over the whole input.
SELECT * FROM silver_customers
