SELECT year(sale_date)::INT AS year, 'Q' || quarter(sale_date) AS quarter,
       date_diff('quarter', sale_date, arrived_at::DATE)::INT AS quarters_late, count(*) AS records,
       sum(total)::BIGINT AS total_amount, max(arrived_at::DATE - sale_date)::INT AS max_days_late
FROM {{typed_txns}}
WHERE quarters_late > 0
GROUP BY ALL
