SELECT grouping(product_name) = 0 AS by_product, grouping(region) = 0 AS by_region,
       CASE grouping(year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END
           AS time_grain,
       product_name, region, year, quarter,
       sum(total)::DECIMAL(18, 2) AS total_sales, sum(quantity)::BIGINT AS total_units
FROM {{sales_of_reps_and_products}}
GROUP BY CUBE (product_name, region), ROLLUP (year, quarter)
HAVING count(*) > 0
