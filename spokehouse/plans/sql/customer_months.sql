-- Per customer and order month with a date: revenue, with the customer's first order date.
WITH cm AS (
    SELECT customer_key, year, month, sum(sales_amount) AS revenue, min(order_date) AS month_first
    FROM fact_dated
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key, year, month
)
SELECT cm.*, fo.first_order
FROM cm JOIN (SELECT customer_key, min(month_first) AS first_order FROM cm GROUP BY customer_key) fo
  ON fo.customer_key = cm.customer_key
