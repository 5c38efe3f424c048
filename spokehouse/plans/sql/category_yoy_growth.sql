-- Revenue per category and order year with growth over the previous year.
WITH g AS (
    SELECT p.category, f.year, sum(f.sales_amount) AS revenue
    FROM fact_dated f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY p.category, f.year
)
SELECT g.category, g.year, g.revenue, pr.revenue AS prior_revenue,
       CASE WHEN pr.revenue IS NULL OR pr.revenue = 0 THEN NULL ELSE (g.revenue - pr.revenue) / pr.revenue END AS growth
FROM g LEFT JOIN g pr ON pr.category IS NOT DISTINCT FROM g.category AND pr.year = g.year - 1
