-- Recency, frequency and monetary value per customer, each scored 1-5 by position.
WITH g AS (
    SELECT customer_key, max(order_date) AS last_order, count(DISTINCT order_number) AS frequency,
           CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) AS monetary
    FROM fact_dated WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key
),
r AS (
    SELECT customer_key, CAST(((SELECT max(last_order) FROM g) + 1) - last_order AS INTEGER) AS recency_days,
           frequency, monetary, count(*) OVER () AS n
    FROM g
)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_key) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency ASC, customer_key) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary ASC, customer_key) - 1) / n) AS INTEGER) AS m_score
FROM r
