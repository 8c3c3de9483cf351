SELECT file_name, pos, rep_id, customer, country, sale_date, sale_date::VARCHAR AS iso_date,
       year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       'Q' || quarter(sale_date) AS quarter, product, quantity, currency, total
FROM {{typed_txns}}
