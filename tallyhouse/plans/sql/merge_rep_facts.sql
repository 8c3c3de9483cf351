WITH sales AS (
    SELECT rep_id, sale_date, total, false AS is_new FROM stored_sales
    UNION ALL
    SELECT rep_id, sale_date, total, true FROM {{typed_txns}}
)
SELECT rep_id, first_name || ' ' || last_name AS rep_name, year(sale_date)::INT AS year,
       'Q' || quarter(sale_date) AS quarter, count(total) AS total_transactions,
       sum(total)::DECIMAL(18, 2) AS total_sold_amount,
       (sign(sum(total)) * ((200 * abs(sum(total)) + count(total)) // (2 * count(total))) * 0.01)
           ::DECIMAL(18, 2) AS average_sold_amount,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS change
FROM sales JOIN stored_reps USING (rep_id)
GROUP BY ALL
