-- Monthly cohorts by first order month and how many of each buy k months later.
WITH x AS (
    SELECT customer_key, CAST(date_trunc('month', first_order) AS DATE) AS cohort,
           CAST((year - year(first_order)) * 12 + month - month(first_order) AS INTEGER) AS months_since
    FROM customer_months
),
a AS (SELECT cohort, months_since, count(*) AS active FROM x GROUP BY cohort, months_since),
s AS (SELECT cohort, count(*) AS cohort_size FROM x WHERE months_since = 0 GROUP BY cohort)
SELECT a.cohort, a.months_since, a.active, s.cohort_size, a.active / s.cohort_size AS retention
FROM a JOIN s ON s.cohort = a.cohort
