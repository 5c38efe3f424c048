-- Top 10 products by revenue with units and margin over current cost.
WITH g AS (
    SELECT product_key, sum(sales_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key
),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_key ASC) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS rank, r.product_key, p.product_number, p.product_name, r.revenue, r.units,
       r.revenue - r.units * p.cost AS margin
FROM r LEFT JOIN dim_products p ON p.product_key = r.product_key
WHERE rn <= 10
