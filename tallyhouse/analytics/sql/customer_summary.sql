WITH main_reps AS (
    SELECT cus_id, rep_id AS main_rep_id FROM stored_sales
    WHERE rep_id IS NOT NULL
    GROUP BY cus_id, rep_id
    QUALIFY row_number() OVER (PARTITION BY cus_id ORDER BY count(*) DESC, rep_id) = 1
)
SELECT cus_id, customer, country, count(txn_id) AS sales, count(DISTINCT pdt_id) AS products,
       sum(total)::BIGINT AS total_amount, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       ((SELECT max(sale_date) FROM stored_sales) - max(sale_date))::INT AS days_since_last,
       main_rep_id
FROM stored_customers LEFT JOIN stored_sales USING (cus_id) LEFT JOIN main_reps USING (cus_id)
GROUP BY cus_id, customer, country, main_rep_id
