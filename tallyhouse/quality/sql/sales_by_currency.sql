SELECT region, year, quarter, currency, count(*) AS sales, sum(total)::BIGINT AS total_amount,
       count(currency) OVER (PARTITION BY region, year, quarter) > 1 AS mixed
FROM {{sales_of_reps}}
GROUP BY region, year, quarter, currency
