WITH totals AS (
    SELECT year(sale_date)::INT AS year, 'Q' || quarter(sale_date) AS quarter, rep_id,
           first_name || ' ' || last_name AS rep_name, sum(total)::DECIMAL(18, 2) AS total_sales
    FROM {{typed_txns}} JOIN stored_reps USING (rep_id)
    WHERE sale_date IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY year, quarter ORDER BY total_sales DESC))::INT AS sales_rank
FROM totals
QUALIFY sales_rank <= 5
