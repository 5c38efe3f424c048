-- Revenue, units and share per category and subcategory with category subtotals and a grand total.
WITH f AS (
    SELECT f.sales_amount, f.quantity, p.category, p.subcategory
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
),
r AS (
    SELECT GROUPING(category, subcategory) AS gid, category, subcategory, sum(sales_amount) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM f GROUP BY ROLLUP (category, subcategory)
),
t AS (SELECT revenue AS total FROM r WHERE gid = 3)
SELECT CAST(CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level, category, subcategory, revenue, units,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL ELSE revenue / t.total END AS share
FROM r CROSS JOIN t
