-- Lines, revenue and units per order month of the cleaned sales lines.
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS lines,
       CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM silver_sales
GROUP BY 1, 2
