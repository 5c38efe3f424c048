-- Per customer key: country and five-year age band (completed years today) of its smallest birth date.
SELECT customer_key, country,
       CASE WHEN birth_date IS NULL THEN NULL
            ELSE CAST(CAST(floor(age / 5.0) AS INTEGER) * 5 AS VARCHAR) || '-' || CAST(CAST(floor(age / 5.0) AS INTEGER) * 5 + 4 AS VARCHAR)
       END AS age_band
FROM (
    SELECT customer_key, country, birth_date,
           year(current_date) - year(birth_date)
           - CASE WHEN month(current_date) < month(birth_date)
                    OR (month(current_date) = month(birth_date) AND day(current_date) < day(birth_date)) THEN 1 ELSE 0 END AS age
    FROM customer_attributes
) aged
