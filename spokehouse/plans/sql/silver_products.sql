-- Newest row per product version, key split, line decoded, cost defaulted, validity end dates derived.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY prd_id
            ORDER BY prd_start_dt DESC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                     prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS rn
        FROM crm_prd_info
        WHERE prd_id IS NOT NULL
    ) r WHERE rn = 1
)
SELECT CAST(prd_id AS BIGINT) AS product_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS category_id,
       substring(prd_key, 7) AS prd_key_id,
       prd_nm AS product_name,
       CAST(coalesce(prd_cost, 0) AS DOUBLE) AS product_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS product_line,
       CAST(prd_start_dt AS DATE) AS start_date,
       CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
           PARTITION BY prd_key ORDER BY CAST(prd_start_dt AS DATE) ASC NULLS LAST, prd_id ASC) - INTERVAL 1 DAY AS DATE) AS end_date
FROM latest
