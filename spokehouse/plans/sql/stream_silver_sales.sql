-- The streamed silver sales table equals silver sales over the whole input.
SELECT * FROM silver_sales
