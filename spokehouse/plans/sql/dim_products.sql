-- Current product versions with catalogue attributes and a dense surrogate key.
SELECT CAST(row_number() OVER (
           ORDER BY p.start_date ASC NULLS LAST, p.prd_key_id ASC NULLS LAST, p.product_id ASC NULLS LAST,
                    k.cat ASC NULLS LAST, k.subcat ASC NULLS LAST, k.maintenance ASC NULLS LAST) AS BIGINT) AS product_key,
       p.product_id, p.prd_key_id AS product_number, p.product_name, p.category_id,
       k.cat AS category, k.subcat AS subcategory, p.product_line, p.product_cost AS cost, p.start_date,
       k.maintenance
FROM silver_products p
LEFT JOIN silver_erp_categories k ON p.category_id = k.id
WHERE p.end_date IS NULL
