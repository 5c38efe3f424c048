-- Exact repeated rows per bronze table, NULL equal to NULL.
SELECT 'crm_cust_info' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, count(*) AS n FROM crm_cust_info GROUP BY ALL) g
UNION ALL
SELECT 'crm_prd_info' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt, count(*) AS n FROM crm_prd_info GROUP BY ALL) g
UNION ALL
SELECT 'crm_sales_details' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price, count(*) AS n FROM crm_sales_details GROUP BY ALL) g
UNION ALL
SELECT 'erp_cust_az12' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT cid, bdate, gen, count(*) AS n FROM erp_cust_az12 GROUP BY ALL) g
UNION ALL
SELECT 'erp_loc_a101' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT cid, cntry, count(*) AS n FROM erp_loc_a101 GROUP BY ALL) g
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT id, cat, subcat, maintenance, count(*) AS n FROM erp_px_cat_g1v2 GROUP BY ALL) g
