-- Distinct buying customers, orders and lines per order month.
SELECT year, month, count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS orders,
       count(*) AS lines
FROM fact_dated WHERE order_date IS NOT NULL
GROUP BY year, month
