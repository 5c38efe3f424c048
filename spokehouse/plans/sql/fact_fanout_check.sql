-- Fact versus silver sales row counts, with the rows repeated by multi-row dimension keys.
WITH c AS (
    SELECT (SELECT count(*) FROM silver_sales) AS silver_rows,
           (SELECT count(*) FROM fact_sales) AS fact_rows,
           (SELECT count(*) FROM silver_sales WHERE customer_id IN
               (SELECT customer_id FROM dim_customers GROUP BY customer_id HAVING count(*) > 1)) AS customer_multiplied,
           (SELECT count(*) FROM silver_sales WHERE product_key IN
               (SELECT product_number FROM dim_products GROUP BY product_number HAVING count(*) > 1)) AS product_multiplied
)
SELECT silver_rows, fact_rows, customer_multiplied, product_multiplied, fact_rows - silver_rows AS extra_rows FROM c
