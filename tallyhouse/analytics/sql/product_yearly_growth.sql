WITH quarters AS (
    SELECT pdt_id, product_name, year, quarter, sum(total)::DECIMAL(18, 2) AS total_sales
    FROM {{sales_of_reps_and_products}}
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT q.*, p.total_sales AS prior_sales,
       CASE WHEN p.total_sales > 0
            THEN (q.total_sales::DOUBLE - p.total_sales) / p.total_sales END AS growth
FROM quarters q
LEFT JOIN quarters p ON p.pdt_id = q.pdt_id AND p.quarter = q.quarter AND p.year = q.year - 1
