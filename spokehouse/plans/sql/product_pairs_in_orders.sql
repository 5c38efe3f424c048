-- Product pairs sharing at least 5 orders, with support and confidence.
WITH l AS (
    SELECT DISTINCT order_number, product_key FROM fact_sales
    WHERE product_key IS NOT NULL AND order_number IS NOT NULL
),
n AS (SELECT product_key, count(*) AS cnt FROM l GROUP BY product_key),
tot AS (SELECT count(DISTINCT order_number) AS orders FROM l),
p AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
    FROM l a JOIN l b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, p.orders_together, p.orders_together / tot.orders AS support,
       p.orders_together / na.cnt AS confidence_a_to_b, p.orders_together / nb.cnt AS confidence_b_to_a
FROM p JOIN n na ON na.product_key = p.product_a JOIN n nb ON nb.product_key = p.product_b CROSS JOIN tot
