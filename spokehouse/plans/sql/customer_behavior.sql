-- Per customer key: demographics, orders, spend, units, first and last order date.
SELECT a.customer_key, a.country, a.gender, a.birth_date,
       CASE WHEN s.customer_key IS NULL THEN 0 ELSE s.orders END AS orders,
       CASE WHEN s.customer_key IS NULL THEN 0.0 ELSE s.spend END AS spend,
       CAST(CASE WHEN s.customer_key IS NULL THEN 0 ELSE s.units END AS BIGINT) AS units,
       s.first_order_date, s.last_order_date
FROM customer_attributes a LEFT JOIN customer_sales s ON s.customer_key = a.customer_key
