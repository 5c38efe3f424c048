-- Shipping delay statistics per order month.
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS lines, count(ship_date) AS dated_lines, avg(ship_date - order_date) AS avg_ship_days,
       count(*) FILTER (WHERE ship_date > due_date) AS late_lines,
       count(*) FILTER (WHERE ship_date < order_date) AS early_lines
FROM silver_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2
