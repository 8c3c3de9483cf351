SELECT product_name, region, year,
       (sum(total) FILTER (quarter = 'Q1'))::DECIMAL(18, 2) AS q1,
       (sum(total) FILTER (quarter = 'Q2'))::DECIMAL(18, 2) AS q2,
       (sum(total) FILTER (quarter = 'Q3'))::DECIMAL(18, 2) AS q3,
       (sum(total) FILTER (quarter = 'Q4'))::DECIMAL(18, 2) AS q4,
       sum(total)::DECIMAL(18, 2) AS year_total
FROM {{sales_of_reps_and_products}}
WHERE year IS NOT NULL
GROUP BY product_name, region, year
