-- Monthly revenue, orders and units with the change from the previous observed month.
WITH g AS (
    SELECT year, month, sum(sales_amount) AS revenue, count(DISTINCT order_number) AS orders,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM fact_dated GROUP BY year, month
)
SELECT year, month, revenue, orders, units, revenue - lag(revenue) OVER (ORDER BY year, month) AS revenue_change
FROM g WHERE year IS NOT NULL
UNION ALL
SELECT year, month, revenue, orders, units, CAST(NULL AS DOUBLE) FROM g WHERE year IS NULL
