WITH rep_years AS (
    SELECT *, unnest((
        SELECT list(DISTINCT year(sale_date)::INT) FROM stored_sales WHERE sale_date IS NOT NULL
    )) AS year
    FROM stored_reps
)
SELECT r.rep_id, year, first_name || ' ' || last_name AS rep_name, territory AS region,
       max(sale_date) AS last_sale_before
FROM rep_years r LEFT JOIN stored_sales s ON s.rep_id = r.rep_id AND year(sale_date) <= year
GROUP BY r.rep_id, year, first_name, last_name, territory
HAVING year(max(sale_date)) IS DISTINCT FROM year
