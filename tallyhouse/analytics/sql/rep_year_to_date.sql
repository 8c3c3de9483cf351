WITH billed AS (
    SELECT rep_id, year, region, quarter, total FROM {{sales_of_reps}}
    WHERE year IS NOT NULL AND total IS NOT NULL
), quarters AS (
    SELECT rep_id, year, quarter, region, sum(total)::DECIMAL(18, 2) AS quarter_amount,
           (sum(sum(total)) OVER (PARTITION BY rep_id, year ORDER BY quarter))::DECIMAL(18, 2)
               AS ytd_amount
    FROM (
        SELECT * FROM billed
        UNION ALL
        SELECT rep_id, year, region, unnest(['Q1', 'Q2', 'Q3', 'Q4']), 0 FROM billed
    )
    GROUP BY rep_id, year, quarter, region
)
SELECT *, (rank() OVER (PARTITION BY region, year, quarter ORDER BY ytd_amount DESC))::INT
              AS region_rank
FROM quarters
