WITH sales AS (
    SELECT *, false AS is_new FROM stored_sales SEMI JOIN stored_products USING (pdt_id)
    UNION ALL
    SELECT *, true FROM {{load_next_batch}} ANTI JOIN stored_sales USING (txn_id)
)
SELECT pdt_id, product AS product_name, year(sale_date)::INT AS year,
       'Q' || quarter(sale_date) AS quarter, territory AS region,
       sum(total)::DECIMAL(18, 2) AS total_sales, sum(quantity)::BIGINT AS total_units,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS change
FROM sales JOIN stored_reps USING (rep_id)
JOIN (SELECT pdt_id, product FROM {{extend_products}}) USING (pdt_id)
GROUP BY ALL
