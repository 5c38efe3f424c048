-- Row counts of the four gold tables.
SELECT 'dim_customers' AS model, count(*) AS rows FROM dim_customers
UNION ALL
SELECT 'dim_products' AS model, count(*) AS rows FROM dim_products
UNION ALL
SELECT 'dim_dates' AS model, count(*) AS rows FROM dim_dates
UNION ALL
SELECT 'fact_sales' AS model, count(*) AS rows FROM fact_sales
