-- Runs of days missing from the date dimension between its first and last date.
WITH x AS (SELECT date_value, lead(date_value) OVER (ORDER BY date_value) AS nxt FROM dim_dates)
SELECT CAST(date_value + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - date_value - 1 AS INTEGER) AS days
FROM x WHERE nxt - date_value > 1
