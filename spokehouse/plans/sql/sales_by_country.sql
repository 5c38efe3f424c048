-- Revenue, buying customers and revenue per customer per customer country, ranked.
WITH g AS (
    SELECT a.country, sum(f.sales_amount) AS revenue, count(DISTINCT f.customer_key) AS customers
    FROM fact_sales f LEFT JOIN customer_attributes a ON a.customer_key = f.customer_key
    GROUP BY a.country
)
SELECT country, revenue, customers, CASE WHEN customers = 0 THEN NULL ELSE revenue / customers END AS revenue_per_customer,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM g
