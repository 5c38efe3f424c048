-- ERP demographics: NAS prefix removed, impossible birth dates nulled, gender decoded.
SELECT CASE WHEN cid LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > current_date OR bdate < DATE '1924-12-31' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gender
FROM erp_cust_az12
