SELECT product_name, year, quarter, sum(total)::DECIMAL(18, 2) AS total_quarterly_sales
FROM {{sales_of_reps_and_products}}
GROUP BY ALL
ORDER BY product_name NULLS FIRST, year NULLS FIRST, quarter NULLS FIRST
