-- Subcategories ranked by revenue within their category, with share of the category.
WITH g AS (
    SELECT p.category, p.subcategory, sum(f.sales_amount) AS revenue
    FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY p.category, p.subcategory
)
SELECT category, subcategory, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY category) END AS share,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM g
