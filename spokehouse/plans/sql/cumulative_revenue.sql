-- Daily revenue and its running total by order date.
WITH d AS (
    SELECT order_date, sum(sales_amount) AS revenue FROM fact_dated WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT order_date, revenue,
       sum(revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM d
