-- Repeated non-NULL keys of five silver tables.
SELECT 'crm_cust_info' AS model, 'id' AS column_name, count(*) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT id, count(*) AS n FROM silver_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) r
UNION ALL
SELECT 'crm_product_info' AS model, 'product_id' AS column_name, count(*) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT product_id, count(*) AS n FROM silver_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) r
UNION ALL
SELECT 'erp_customer_info' AS model, 'cid' AS column_name, count(*) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT cid, count(*) AS n FROM silver_erp_customers WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1) r
UNION ALL
SELECT 'erp_customer_locations' AS model, 'cid' AS column_name, count(*) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT cid, count(*) AS n FROM silver_erp_locations WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1) r
UNION ALL
SELECT 'erp_px_cat' AS model, 'id' AS column_name, count(*) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT id, count(*) AS n FROM silver_erp_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) r
