SELECT rep_id, rep_name, year, quarter, count(total) AS total_transactions,
       sum(total)::DECIMAL(18, 2) AS total_sold_amount,
       (sign(sum(total)) * ((200 * abs(sum(total)) + count(total)) // (2 * count(total))) * 0.01)
           ::DECIMAL(18, 2) AS average_sold_amount
FROM {{sales_of_reps}}
GROUP BY ALL
