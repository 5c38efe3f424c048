-- Distinct observed sales dates with MD5 key and calendar attributes.
WITH d AS (
    SELECT order_date AS date_value FROM silver_sales
    UNION SELECT ship_date FROM silver_sales
    UNION SELECT due_date FROM silver_sales
)
SELECT date_value, md5(strftime(date_value, '%Y-%m-%d')) AS date_key,
       CAST(year(date_value) AS INTEGER) AS year, CAST(month(date_value) AS INTEGER) AS month,
       CAST(day(date_value) AS INTEGER) AS day, CAST(quarter(date_value) AS INTEGER) AS quarter,
       dayname(date_value) AS day_name, monthname(date_value) AS month_name
FROM d
WHERE date_value IS NOT NULL
