-- Per bronze column: rows, NULLs, distinct values and, for text, blank and padded values and lengths.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cst_id IS NULL) AS nulls,
       count(DISTINCT cst_id) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cst_key IS NULL) AS nulls,
       count(DISTINCT cst_key) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cst_key, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cst_key, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cst_key, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cst_key)) AS INTEGER) AS min_length, CAST(max(length(cst_key)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cst_firstname IS NULL) AS nulls,
       count(DISTINCT cst_firstname) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cst_firstname, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cst_firstname, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cst_firstname, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cst_firstname)) AS INTEGER) AS min_length, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cst_lastname IS NULL) AS nulls,
       count(DISTINCT cst_lastname) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cst_lastname, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cst_lastname, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cst_lastname, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cst_lastname)) AS INTEGER) AS min_length, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cst_marital_status IS NULL) AS nulls,
       count(DISTINCT cst_marital_status) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cst_marital_status, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cst_marital_status, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cst_marital_status, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cst_marital_status)) AS INTEGER) AS min_length, CAST(max(length(cst_marital_status)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cst_gndr IS NULL) AS nulls,
       count(DISTINCT cst_gndr) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cst_gndr, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cst_gndr, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cst_gndr, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cst_gndr)) AS INTEGER) AS min_length, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cst_create_date IS NULL) AS nulls,
       count(DISTINCT cst_create_date) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prd_id IS NULL) AS nulls,
       count(DISTINCT prd_id) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prd_key IS NULL) AS nulls,
       count(DISTINCT prd_key) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(prd_key, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(prd_key, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(prd_key, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(prd_key)) AS INTEGER) AS min_length, CAST(max(length(prd_key)) AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prd_nm IS NULL) AS nulls,
       count(DISTINCT prd_nm) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(prd_nm, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(prd_nm, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(prd_nm, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(prd_nm)) AS INTEGER) AS min_length, CAST(max(length(prd_nm)) AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prd_cost IS NULL) AS nulls,
       count(DISTINCT prd_cost) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prd_line IS NULL) AS nulls,
       count(DISTINCT prd_line) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(prd_line, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(prd_line, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(prd_line, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(prd_line)) AS INTEGER) AS min_length, CAST(max(length(prd_line)) AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prd_start_dt IS NULL) AS nulls,
       count(DISTINCT prd_start_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prd_end_dt IS NULL) AS nulls,
       count(DISTINCT prd_end_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_ord_num IS NULL) AS nulls,
       count(DISTINCT sls_ord_num) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(sls_ord_num, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(sls_ord_num, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(sls_ord_num, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(sls_ord_num)) AS INTEGER) AS min_length, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_prd_key IS NULL) AS nulls,
       count(DISTINCT sls_prd_key) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(sls_prd_key, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(sls_prd_key, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(sls_prd_key, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(sls_prd_key)) AS INTEGER) AS min_length, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_cust_id IS NULL) AS nulls,
       count(DISTINCT sls_cust_id) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_order_dt IS NULL) AS nulls,
       count(DISTINCT sls_order_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_ship_dt IS NULL) AS nulls,
       count(DISTINCT sls_ship_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_due_dt IS NULL) AS nulls,
       count(DISTINCT sls_due_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_sales IS NULL) AS nulls,
       count(DISTINCT sls_sales) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_quantity IS NULL) AS nulls,
       count(DISTINCT sls_quantity) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sls_price IS NULL) AS nulls,
       count(DISTINCT sls_price) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cid IS NULL) AS nulls,
       count(DISTINCT cid) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cid, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cid, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cid, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cid)) AS INTEGER) AS min_length, CAST(max(length(cid)) AS INTEGER) AS max_length
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bdate IS NULL) AS nulls,
       count(DISTINCT bdate) AS distinct_values, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gen IS NULL) AS nulls,
       count(DISTINCT gen) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(gen, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(gen, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(gen, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(gen)) AS INTEGER) AS min_length, CAST(max(length(gen)) AS INTEGER) AS max_length
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cid IS NULL) AS nulls,
       count(DISTINCT cid) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cid, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cid, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cid, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cid)) AS INTEGER) AS min_length, CAST(max(length(cid)) AS INTEGER) AS max_length
FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cntry IS NULL) AS nulls,
       count(DISTINCT cntry) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cntry, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cntry, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cntry, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cntry)) AS INTEGER) AS min_length, CAST(max(length(cntry)) AS INTEGER) AS max_length
FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
       count(DISTINCT id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(id)) AS INTEGER) AS min_length, CAST(max(length(id)) AS INTEGER) AS max_length
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cat IS NULL) AS nulls,
       count(DISTINCT cat) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(cat, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(cat, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(cat, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(cat)) AS INTEGER) AS min_length, CAST(max(length(cat)) AS INTEGER) AS max_length
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subcat IS NULL) AS nulls,
       count(DISTINCT subcat) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(subcat, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(subcat, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(subcat, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(subcat)) AS INTEGER) AS min_length, CAST(max(length(subcat)) AS INTEGER) AS max_length
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE maintenance IS NULL) AS nulls,
       count(DISTINCT maintenance) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(maintenance, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE NOT regexp_full_match(maintenance, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(maintenance, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS padded,
       CAST(min(length(maintenance)) AS INTEGER) AS min_length, CAST(max(length(maintenance)) AS INTEGER) AS max_length
FROM erp_px_cat_g1v2
