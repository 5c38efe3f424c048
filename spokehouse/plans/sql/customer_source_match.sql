-- Per CRM customer: matching ERP demographic and location rows.
SELECT c.id, c.customer_key,
       (SELECT count(*) FROM silver_erp_customers e WHERE e.cid = c.customer_key) AS demographic_rows,
       (SELECT count(*) FROM silver_erp_locations l WHERE l.cid = c.customer_key) AS location_rows
FROM silver_customers c
