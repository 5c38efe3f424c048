-- Failures of the declared column checks of the four gold tables.
SELECT 'dim_customers' AS model, 'customer_id' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_customers' AS model, 'customer_key' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM dim_customers WHERE customer_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_customers' AS model, 'customer_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) r) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'product_id' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM dim_products WHERE product_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'product_number' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM dim_products WHERE product_number IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'product_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) r) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'date_key' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM dim_dates WHERE date_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'date_value' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM dim_dates WHERE date_value IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'date_key' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1) r) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'date_value' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT date_value FROM dim_dates WHERE date_value IS NOT NULL GROUP BY date_value HAVING count(*) > 1) r) AS BIGINT) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'order_number' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM fact_sales WHERE order_number IS NULL) AS BIGINT) AS failures
