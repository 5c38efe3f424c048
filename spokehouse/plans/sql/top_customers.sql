-- The 100 customers with the highest spend, with orders and country.
WITH g AS (
    SELECT customer_key, sum(sales_amount) AS spend, count(DISTINCT order_number) AS orders
    FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
),
r AS (SELECT *, row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_key ASC) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS rank, r.customer_key, a.country, r.spend, r.orders
FROM r LEFT JOIN customer_attributes a ON a.customer_key = r.customer_key
WHERE rn <= 100
