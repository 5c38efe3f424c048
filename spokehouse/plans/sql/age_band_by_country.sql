-- Customers per country and age band with the band's share of its country.
WITH g AS (SELECT country, age_band, count(*) AS customers FROM customer_bands GROUP BY country, age_band)
SELECT country, age_band, customers, customers / sum(customers) OVER (PARTITION BY country) AS share
FROM g
