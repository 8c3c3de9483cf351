SELECT sum(quantity)::BIGINT AS total_units
FROM {{sales_of_reps_and_products}}
WHERE product_name = 'Quorvanex' AND region = 'EMEA' AND year = 2022
