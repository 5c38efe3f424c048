-- Fact rows with the order date, year and month of their order date key.
SELECT f.*, d.date_value AS order_date, d.year, d.month
FROM fact_sales f
LEFT JOIN dim_dates d ON d.date_key = f.key_order_date
