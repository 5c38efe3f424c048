-- Failures of the declared column checks of the six silver tables.
SELECT 'crm_cust_info' AS model, 'id' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_customers WHERE id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_cust_info' AS model, 'firstname' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_customers WHERE firstname IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_cust_info' AS model, 'lastname' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_customers WHERE lastname IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_cust_info' AS model, 'customer_key' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_customers WHERE customer_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_cust_info' AS model, 'marital_status' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_customers WHERE marital_status IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_cust_info' AS model, 'gender' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_customers WHERE gender IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_cust_info' AS model, 'id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT id FROM silver_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) r) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_cust_info' AS model, 'marital_status' AS column_name, 'accepted_values' AS "check", CAST((SELECT count(DISTINCT marital_status) FROM silver_customers WHERE marital_status NOT IN ('Single', 'Married', 'N/A')) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_cust_info' AS model, 'gender' AS column_name, 'accepted_values' AS "check", CAST((SELECT count(DISTINCT gender) FROM silver_customers WHERE gender NOT IN ('Male', 'Female', 'N/A')) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_product_info' AS model, 'product_id' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_products WHERE product_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_product_info' AS model, 'category_id' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_products WHERE category_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_product_info' AS model, 'product_name' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_products WHERE product_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_product_info' AS model, 'product_cost' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_products WHERE product_cost IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_product_info' AS model, 'product_line' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_products WHERE product_line IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_product_info' AS model, 'start_date' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_products WHERE start_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_product_info' AS model, 'product_id' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) r) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_product_info' AS model, 'product_line' AS column_name, 'accepted_values' AS "check", CAST((SELECT count(DISTINCT product_line) FROM silver_products WHERE product_line NOT IN ('Mountain', 'Road', 'Touring', 'Other Sales', 'N/A')) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_sales_details' AS model, 'order_number' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_sales WHERE order_number IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_sales_details' AS model, 'product_key' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_sales WHERE product_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_sales_details' AS model, 'customer_id' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_sales WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_sales_details' AS model, 'sales_amount' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_sales WHERE sales_amount IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_sales_details' AS model, 'quantity' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_sales WHERE quantity IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'crm_sales_details' AS model, 'unit_price' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_sales WHERE unit_price IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'erp_customer_info' AS model, 'cid' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_erp_customers WHERE cid IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'erp_customer_info' AS model, 'gender' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_erp_customers WHERE gender IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'erp_customer_info' AS model, 'cid' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT cid FROM silver_erp_customers WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1) r) AS BIGINT) AS failures
UNION ALL
SELECT 'erp_customer_info' AS model, 'gender' AS column_name, 'accepted_values' AS "check", CAST((SELECT count(DISTINCT gender) FROM silver_erp_customers WHERE gender NOT IN ('Female', 'Male', 'N/A')) AS BIGINT) AS failures
UNION ALL
SELECT 'erp_customer_locations' AS model, 'cid' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_erp_locations WHERE cid IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'erp_customer_locations' AS model, 'cntry' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_erp_locations WHERE cntry IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'erp_customer_locations' AS model, 'cid' AS column_name, 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT cid FROM silver_erp_locations WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1) r) AS BIGINT) AS failures
UNION ALL
SELECT 'erp_px_cat' AS model, 'id' AS column_name, 'not_null' AS "check", CAST((SELECT count(*) FROM silver_erp_categories WHERE id IS NULL) AS BIGINT) AS failures
