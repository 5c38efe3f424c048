-- Revenue per order year and product line with the line's share of the year.
WITH g AS (
    SELECT f.year, p.product_line, sum(f.sales_amount) AS revenue
    FROM fact_dated f LEFT JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY f.year, p.product_line
)
SELECT year, product_line, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY year) END AS share
FROM g
