SELECT quarter, sum(total)::DECIMAL(18, 2) AS total_sales
FROM {{sales_of_reps_and_products}}
WHERE product_name = 'Quorvanex' AND year = 2021
GROUP BY quarter
ORDER BY quarter
