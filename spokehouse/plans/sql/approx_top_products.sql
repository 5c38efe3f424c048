-- The 20 products on the most cleaned sales lines, ties by product key.
SELECT product_key, CAST(count(*) AS DOUBLE) AS lines_estimate
FROM silver_sales WHERE product_key IS NOT NULL
GROUP BY product_key
ORDER BY count(*) DESC, product_key ASC
LIMIT 20
