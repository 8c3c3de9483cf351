SELECT rep_id, rep_name, year, quarter, currency, sum(total)::BIGINT AS net_amount,
       sum(total) * any_value(commission) / 100 AS payout
FROM {{sales_of_reps}}
WHERE year IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
