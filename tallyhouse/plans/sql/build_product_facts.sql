SELECT pdt_id, product_name, year, quarter, region,
       sum(total)::DECIMAL(18, 2) AS total_sales, sum(quantity)::BIGINT AS total_units
FROM {{sales_of_reps_and_products}}
GROUP BY ALL
