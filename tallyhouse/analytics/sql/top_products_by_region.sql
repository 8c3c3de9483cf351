SELECT region, year, pdt_id, product_name, sum(total)::DECIMAL(18, 2) AS total_sales,
       (rank() OVER (PARTITION BY region, year ORDER BY sum(total) DESC))::INT AS sales_rank,
       CASE WHEN sum(sum(total)) OVER market > 0 THEN sum(total) / sum(sum(total)) OVER market END
           AS share
FROM {{sales_of_reps_and_products}}
WHERE year IS NOT NULL AND total IS NOT NULL
GROUP BY region, year, pdt_id, product_name
WINDOW market AS (PARTITION BY region, year)
QUALIFY sales_rank <= 5
