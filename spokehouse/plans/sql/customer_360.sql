-- One profile row per customer key with totals, last order and favourite category.
WITH fav AS (
    SELECT customer_key, category FROM (
        SELECT customer_key, category,
               row_number() OVER (PARTITION BY customer_key ORDER BY rev DESC NULLS LAST, category ASC) AS rn
        FROM (
            SELECT f.customer_key, p.category, sum(f.sales_amount) AS rev
            FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
            WHERE f.customer_key IS NOT NULL AND p.category IS NOT NULL
            GROUP BY f.customer_key, p.category
        ) per_category
    ) ranked WHERE rn = 1
)
SELECT a.customer_key, a.first_name, a.last_name, a.gender, a.marital_status, a.birth_date, a.country,
       CASE WHEN s.customer_key IS NULL THEN 0 ELSE s.orders END AS orders,
       CASE WHEN s.customer_key IS NULL THEN 0.0 ELSE s.spend END AS spend,
       s.last_order_date, fav.category AS favourite_category
FROM customer_attributes a
LEFT JOIN customer_sales s ON s.customer_key = a.customer_key
LEFT JOIN fav ON fav.customer_key = a.customer_key
