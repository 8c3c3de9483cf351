SELECT * FROM stored_sales
UNION ALL
SELECT (SELECT coalesce(max(txn_id), 0) FROM stored_sales) + place,
       rep_id, cus_id, pdt_id, sale_date, quantity, currency, total
FROM {{accepted_txns}}
LEFT JOIN (SELECT customer, min(cus_id) AS cus_id FROM {{extend_customers}} GROUP BY ALL)
    USING (customer)
LEFT JOIN (SELECT product, min(pdt_id) AS pdt_id FROM {{extend_products}} GROUP BY ALL)
    USING (product)
