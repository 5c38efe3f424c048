-- Per order year, the steps from the source system's total to reported revenue.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
    ) AS copy_no
    FROM crm_sales_details
),
lines AS (
    SELECT copy_no, coalesce(sls_sales, 0) AS source,
           coalesce(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                         THEN abs(sls_quantity) * abs(sls_price) ELSE sls_sales END, 0) AS amount,
           CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(sls_order_dt // 10000 AS INTEGER) END AS order_year,
           greatest(1, (SELECT count(*) FROM dim_customers c WHERE c.customer_id = sls_cust_id))
           * greatest(1, (SELECT count(*) FROM dim_products p WHERE p.product_number = sls_prd_key)) AS copies
    FROM numbered
)
SELECT order_year, sum(source) AS source_amount, sum(amount - source) AS repair_change,
       sum(amount * (copies - 1)) AS fanout_change, sum(amount * copies) AS reported_revenue,
       CAST(coalesce(sum(amount * copies) FILTER (WHERE copy_no > 1), 0) AS DOUBLE) AS repeated_amount
FROM lines
GROUP BY order_year
