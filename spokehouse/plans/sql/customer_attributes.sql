-- Per customer key of the customer dimension, each attribute's smallest non-NULL value.
SELECT customer_key, min(first_name) AS first_name, min(last_name) AS last_name, min(gender) AS gender,
       min(marital_status) AS marital_status, min(birth_date) AS birth_date, min(country) AS country
FROM dim_customers
WHERE customer_key IS NOT NULL
GROUP BY customer_key
