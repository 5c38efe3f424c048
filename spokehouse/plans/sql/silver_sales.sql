-- Sales lines with yyyymmdd dates parsed and amounts and unit prices repaired; every row kept.
SELECT sls_ord_num AS order_number,
       sls_prd_key AS product_key,
       CAST(sls_cust_id AS BIGINT) AS customer_id,
       CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) != 8 THEN NULL
            ELSE CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
       CASE WHEN sls_ship_dt IS NULL OR sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) != 8 THEN NULL
            ELSE CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS ship_date,
       CASE WHEN sls_due_dt IS NULL OR sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) != 8 THEN NULL
            ELSE CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS due_date,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                 THEN abs(sls_quantity) * abs(sls_price) ELSE sls_sales END AS DOUBLE) AS sales_amount,
       sls_quantity AS quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales / NULLIF(sls_quantity, 0)
                 ELSE sls_price END AS DOUBLE) AS unit_price
FROM crm_sales_details
