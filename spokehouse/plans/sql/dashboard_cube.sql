-- Sales figures for all combinations of four attributes, with all subtotals.
SELECT grouping(order_year) = 0 AS by_year, grouping(country) = 0 AS by_country,
       grouping(age_band) = 0 AS by_age_band, grouping(category) = 0 AS by_category,
       order_year, country, age_band, category,
       CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CASE WHEN count(DISTINCT customer_key) > 0
            THEN coalesce(sum(sales_amount), 0) / count(DISTINCT customer_key) END AS revenue_per_customer
FROM (
    SELECT CAST(f.year AS INTEGER) AS order_year, b.country, b.age_band, p.category, f.sales_amount, f.quantity, f.order_number, f.customer_key
    FROM fact_dated f
    LEFT JOIN customer_bands b ON b.customer_key = f.customer_key
    LEFT JOIN dim_products p ON p.product_key = f.product_key
) lines
GROUP BY CUBE (order_year, country, age_band, category)
