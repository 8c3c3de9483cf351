SELECT product AS product_name, year(sale_date)::INT AS year, 'Q' || quarter(sale_date) AS quarter,
       territory AS region, sum(total)::DECIMAL(18, 2) AS total_sales,
       sum(quantity)::BIGINT AS total_units
FROM {{typed_txns}} JOIN stored_reps USING (rep_id)
WHERE product IS NOT NULL
GROUP BY ALL
