-- Row counts of the six silver tables.
SELECT 'crm_cust_info' AS model, count(*) AS rows FROM silver_customers
UNION ALL
SELECT 'crm_product_info' AS model, count(*) AS rows FROM silver_products
UNION ALL
SELECT 'crm_sales_details' AS model, count(*) AS rows FROM silver_sales
UNION ALL
SELECT 'erp_customer_info' AS model, count(*) AS rows FROM silver_erp_customers
UNION ALL
SELECT 'erp_customer_locations' AS model, count(*) AS rows FROM silver_erp_locations
UNION ALL
SELECT 'erp_px_cat' AS model, count(*) AS rows FROM silver_erp_categories
