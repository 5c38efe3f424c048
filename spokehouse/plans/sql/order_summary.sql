-- One row per order number from the cleaned sales lines.
SELECT order_number, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(sales_amount) AS amount,
       count(DISTINCT customer_id) AS customers, min(customer_id) AS customer_id,
       min(order_date) AS order_date, max(ship_date) AS last_ship_date
FROM silver_sales GROUP BY order_number
