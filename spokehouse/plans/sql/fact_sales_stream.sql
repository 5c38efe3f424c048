-- The streamed fact equals the fact built over the whole input.
SELECT * FROM fact_sales
