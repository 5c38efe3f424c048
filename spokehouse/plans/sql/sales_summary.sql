-- Headline figures over all fact rows.
WITH t AS (
    SELECT CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) AS revenue, count(DISTINCT customer_key) AS customers,
           count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units
    FROM fact_sales
)
SELECT revenue, customers, CASE WHEN customers = 0 THEN NULL ELSE revenue / customers END AS revenue_per_customer,
       orders, units
FROM t
