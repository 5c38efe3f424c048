-- Sales lines changed or left NULL by each cleaning rule of the silver sales job.
WITH x AS (
    SELECT b.sls_sales AS raw_sales, b.sls_price AS raw_price, s.*
    FROM crm_sales_details b POSITIONAL JOIN silver_sales s
)
SELECT 'amount_recomputed' AS rule, count(*) FILTER (WHERE raw_sales IS NULL OR sales_amount IS DISTINCT FROM raw_sales) AS rows FROM x
UNION ALL SELECT 'amount_null', count(*) FILTER (WHERE sales_amount IS NULL) FROM x
UNION ALL SELECT 'price_derived', count(*) FILTER (WHERE raw_price IS NULL OR raw_price <= 0) FROM x
UNION ALL SELECT 'price_null', count(*) FILTER (WHERE unit_price IS NULL) FROM x
UNION ALL SELECT 'order_date_null', count(*) FILTER (WHERE order_date IS NULL) FROM x
UNION ALL SELECT 'ship_date_null', count(*) FILTER (WHERE ship_date IS NULL) FROM x
UNION ALL SELECT 'due_date_null', count(*) FILTER (WHERE due_date IS NULL) FROM x
UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE ship_date < order_date) FROM x
