-- Revenue and units per product category and customer gender with share of the category.
WITH g AS (
    SELECT p.category, a.gender, sum(f.sales_amount) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units
    FROM fact_sales f
    LEFT JOIN dim_products p ON p.product_key = f.product_key
    LEFT JOIN customer_attributes a ON a.customer_key = f.customer_key
    GROUP BY p.category, a.gender
)
SELECT category, gender, revenue, units,
       CASE WHEN sum(revenue) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY category) END AS share
FROM g
