-- Customers, share of customers and revenue per five-year age band.
WITH people AS (SELECT age_band, count(*) AS customers FROM customer_bands GROUP BY age_band),
rev AS (
    SELECT b.age_band, sum(f.sales_amount) AS revenue
    FROM fact_sales f LEFT JOIN customer_bands b ON b.customer_key = f.customer_key
    GROUP BY b.age_band
),
total AS (SELECT count(*) AS n FROM customer_bands)
SELECT coalesce(p.age_band, r.age_band) AS age_band, CAST(coalesce(p.customers, 0) AS BIGINT) AS customers,
       CASE WHEN t.n = 0 THEN NULL ELSE coalesce(p.customers, 0) / t.n END AS share, r.revenue
FROM people p FULL OUTER JOIN rev r ON p.age_band IS NOT DISTINCT FROM r.age_band CROSS JOIN total t
