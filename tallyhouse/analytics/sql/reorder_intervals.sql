WITH gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY cus_id, pdt_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT cus_id, pdt_id, sale_date FROM {{purchases}})
    SEMI JOIN stored_products USING (pdt_id)
)
SELECT pdt_id, count(*) AS reorders, count(DISTINCT cus_id) AS repeat_customers,
       avg(gap) AS mean_days, median(gap) AS median_days
FROM gaps
WHERE gap IS NOT NULL
GROUP BY pdt_id
