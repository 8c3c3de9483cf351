SELECT rep_name, year,
       (sign(sum(total)) * ((2 * abs(sum(total)) + count(total)) // (2 * count(total))))::BIGINT
           AS avg_yearly_sales
FROM {{sales_of_reps}}
GROUP BY ALL
