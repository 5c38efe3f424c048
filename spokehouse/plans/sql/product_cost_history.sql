-- Versions per product number and the cost move from the first to the latest version.
WITH o AS (
    SELECT *,
           row_number() OVER (PARTITION BY prd_key_id ORDER BY start_date ASC NULLS LAST, product_id ASC) AS rn_first,
           row_number() OVER (PARTITION BY prd_key_id ORDER BY start_date DESC NULLS FIRST, product_id DESC) AS rn_last
    FROM silver_products
),
g AS (
    SELECT prd_key_id, count(*) AS versions, count(*) FILTER (WHERE end_date IS NULL) AS current_versions,
           max(start_date) FILTER (WHERE rn_first = 1) AS first_start,
           max(start_date) FILTER (WHERE rn_last = 1) AS latest_start,
           max(product_cost) FILTER (WHERE rn_first = 1) AS first_cost,
           max(product_cost) FILTER (WHERE rn_last = 1) AS latest_cost
    FROM o GROUP BY prd_key_id
)
SELECT prd_key_id, versions, current_versions, first_start, latest_start, first_cost, latest_cost,
       CASE WHEN first_cost = 0 THEN NULL ELSE (latest_cost - first_cost) / first_cost END AS cost_change
FROM g
