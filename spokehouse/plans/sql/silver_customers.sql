-- Newest CRM record per customer id (NULL date newest), names trimmed of spaces, codes decoded.
SELECT CAST(cst_id AS BIGINT) AS id,
       cst_key AS customer_key,
       trim(cst_firstname, ' ') AS firstname,
       trim(cst_lastname, ' ') AS lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS gender,
       cst_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS FIRST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                 cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) ranked
WHERE rn = 1
