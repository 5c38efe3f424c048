-- Cleaned ERP keys that match no CRM customer, per ERP source.
SELECT 'demographics' AS source, cid, count(*) AS rows
FROM silver_erp_customers e WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_key = e.cid)
GROUP BY cid
UNION ALL
SELECT 'locations', cid, count(*)
FROM silver_erp_locations l WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_key = l.cid)
GROUP BY cid
