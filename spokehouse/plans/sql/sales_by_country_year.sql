-- Revenue, buyers and orders per customer country and order year.
SELECT a.country, f.year, sum(f.sales_amount) AS revenue, count(DISTINCT f.customer_key) AS customers,
       count(DISTINCT f.order_number) AS orders
FROM fact_dated f LEFT JOIN customer_attributes a ON a.customer_key = f.customer_key
GROUP BY a.country, f.year
