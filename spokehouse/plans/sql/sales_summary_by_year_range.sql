-- Headline figures of the order years 2010 to 2014.
SELECT CAST(2010 AS INTEGER) AS first_year, CAST(2014 AS INTEGER) AS last_year,
       CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) AS revenue, count(DISTINCT customer_key) AS customers,
       CASE WHEN count(DISTINCT customer_key) > 0
            THEN coalesce(sum(sales_amount), 0) / count(DISTINCT customer_key) END AS revenue_per_customer,
       count(DISTINCT order_number) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM fact_dated
WHERE year BETWEEN 2010 AND 2014
