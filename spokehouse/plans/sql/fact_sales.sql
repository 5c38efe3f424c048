-- Sales lines with customer, current product and date keys by left joins on the dimensions.
SELECT s.order_number, p.product_key, c.customer_key,
       od.date_key AS key_order_date, sd.date_key AS key_ship_date, dd.date_key AS key_due_date,
       s.sales_amount, s.quantity, s.unit_price
FROM silver_sales s
LEFT JOIN dim_customers c ON c.customer_id = s.customer_id
LEFT JOIN dim_products p ON p.product_number = s.product_key
LEFT JOIN dim_dates od ON od.date_value = s.order_date
LEFT JOIN dim_dates sd ON sd.date_value = s.ship_date
LEFT JOIN dim_dates dd ON dd.date_value = s.due_date
