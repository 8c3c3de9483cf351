SELECT * FROM stored_sales WHERE rep_id = 887 AND cus_id = 9 AND pdt_id = 8 ORDER BY txn_id LIMIT 10
