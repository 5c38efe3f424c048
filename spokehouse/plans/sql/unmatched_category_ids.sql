-- Category codes of current products that the ERP catalogue lacks.
SELECT category_id, count(*) AS products, count(DISTINCT prd_key_id) AS product_numbers
FROM silver_products p
WHERE end_date IS NULL AND NOT EXISTS (SELECT 1 FROM silver_erp_categories k WHERE k.id = p.category_id)
GROUP BY category_id
