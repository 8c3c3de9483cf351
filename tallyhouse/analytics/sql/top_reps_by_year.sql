SELECT year, rep_id, rep_name, sum(total)::DECIMAL(18, 2) AS total_sales
FROM {{sales_of_reps}}
GROUP BY year, rep_id, rep_name
QUALIFY rank() OVER (PARTITION BY year ORDER BY sum(total) DESC NULLS LAST) <= 5
ORDER BY year NULLS FIRST, total_sales DESC NULLS LAST, rep_id
