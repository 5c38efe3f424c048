-- CRM customers left joined to ERP demographics and locations on the business key.
SELECT c.id AS customer_id, c.customer_key, c.firstname AS first_name, c.lastname AS last_name,
       coalesce(nullif(c.gender, 'N/A'), e.gender, 'N/A') AS gender,
       c.marital_status, e.bdate AS birth_date, l.cntry AS country
FROM silver_customers c
LEFT JOIN silver_erp_customers e ON e.cid = c.customer_key
LEFT JOIN silver_erp_locations l ON l.cid = c.customer_key
