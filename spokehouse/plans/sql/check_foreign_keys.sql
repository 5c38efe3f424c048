-- Fact rows whose key is NULL or absent from its dimension, per key column.
SELECT 'customer_key' AS column_name,
       count(*) FILTER (WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)) AS unresolved,
       count(*) AS rows
FROM fact_sales
UNION ALL
SELECT 'product_key', count(*) FILTER (WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)), count(*)
FROM fact_sales
UNION ALL
SELECT 'key_order_date', count(*) FILTER (WHERE key_order_date IS NULL OR key_order_date NOT IN (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL)), count(*)
FROM fact_sales
UNION ALL
SELECT 'key_ship_date', count(*) FILTER (WHERE key_ship_date IS NULL OR key_ship_date NOT IN (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL)), count(*)
FROM fact_sales
UNION ALL
SELECT 'key_due_date', count(*) FILTER (WHERE key_due_date IS NULL OR key_due_date NOT IN (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL)), count(*)
FROM fact_sales
