WITH sold AS (
    SELECT pdt_id, sale_date, sum(quantity) AS quantity
    FROM stored_sales JOIN stored_products USING (pdt_id)
    WHERE sale_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT pdt_id,
           unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold
    GROUP BY pdt_id
)
SELECT pdt_id, sale_date, coalesce(quantity, 0)::BIGINT AS units,
       (sum(coalesce(quantity, 0)) OVER (
           PARTITION BY pdt_id ORDER BY sale_date RANGE INTERVAL 27 DAY PRECEDING
       ))::BIGINT AS units_28d
FROM days LEFT JOIN sold USING (pdt_id, sale_date)
