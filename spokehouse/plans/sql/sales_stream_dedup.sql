-- Each distinct bronze sales line once.
SELECT DISTINCT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id, sls_order_dt, sls_ship_dt,
       sls_due_dt, sls_sales, sls_quantity, sls_price
FROM crm_sales_details
