WITH quarters AS (
    SELECT year(sale_date)::INT AS year, 'Q' || quarter(sale_date) AS quarter, count(*) AS sales,
           sum(total) AS sales_amount,
           sum(total) FILTER (r.rep_id IS NULL) AS without_rep,
           sum(total) FILTER (r.rep_id IS NOT NULL AND p.pdt_id IS NULL) AS without_product,
           sum(total) FILTER (r.rep_id IS NOT NULL) AS rep_facts_amount,
           sum(total) FILTER (r.rep_id IS NOT NULL AND p.pdt_id IS NOT NULL) AS product_facts_amount
    FROM stored_sales s
    LEFT JOIN stored_reps r ON r.rep_id = s.rep_id
    LEFT JOIN stored_products p ON p.pdt_id = s.pdt_id
    GROUP BY year, quarter
)
SELECT year, quarter, sales, coalesce(COLUMNS('_amount$|^without_'), 0)::DECIMAL(18, 2)
FROM quarters
