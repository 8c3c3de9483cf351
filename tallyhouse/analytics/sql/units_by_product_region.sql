SELECT product_name, region, sum(quantity)::BIGINT AS units_sold
FROM {{sales_of_reps_and_products}}
GROUP BY ALL
