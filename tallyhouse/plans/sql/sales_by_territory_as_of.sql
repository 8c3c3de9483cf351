WITH placed AS (
    SELECT t.*, if(c.rep_id IS NULL, r.territory, c.territory) AS region
    FROM {{typed_txns}} t
    LEFT JOIN {{typed_reps}} c ON c.rep_id = t.rep_id AND c.arrived_at::DATE <= t.sale_date
    LEFT JOIN stored_reps r ON r.rep_id = t.rep_id
    WHERE t.sale_date IS NOT NULL AND coalesce(c.rep_id, r.rep_id) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY t.file_name, t.pos ORDER BY c.arrived_at DESC, c.file_name DESC, c.pos DESC
    ) = 1
)
SELECT region, year(sale_date)::INT AS year, 'Q' || quarter(sale_date) AS quarter, count(*) AS sales,
       sum(total)::DECIMAL(18, 2) AS total_sales, sum(quantity)::BIGINT AS total_units
FROM placed
GROUP BY ALL
