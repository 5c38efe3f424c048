-- New and returning buyers per order month with the revenue of each group.
WITH x AS (SELECT *, (year(first_order) = year AND month(first_order) = month) AS is_new FROM customer_months)
SELECT year, month,
       count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       sum(revenue) FILTER (WHERE is_new) AS new_revenue,
       sum(revenue) FILTER (WHERE NOT is_new) AS returning_revenue
FROM x GROUP BY year, month
