-- Per customer key of the fact: orders, spend, units, first and last order date.
SELECT customer_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS spend,
       CAST(sum(quantity) AS BIGINT) AS units, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_dated
WHERE customer_key IS NOT NULL
GROUP BY customer_key
