SELECT txn_id, region, sale_date::VARCHAR AS sale_day, rep_name, customer, country, product,
       quantity, currency, total
FROM {{sales_of_reps}}
LEFT JOIN stored_customers USING (cus_id)
LEFT JOIN stored_products USING (pdt_id)
WHERE region IN ('EMEA', 'Andes', 'Pacific Rim') AND year IN (2021, 2022)
