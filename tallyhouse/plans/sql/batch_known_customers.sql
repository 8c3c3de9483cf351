SELECT *, cus_id = min(cus_id) OVER (PARTITION BY customer) AS takes_sales
FROM stored_customers
WHERE customer != '' AND customer IN (SELECT customer FROM txn_records)
