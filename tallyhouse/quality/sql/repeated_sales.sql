SELECT txn_id, min(txn_id) OVER alike AS first_txn_id, count(*) OVER alike AS copies, total
FROM stored_sales
WINDOW alike AS (PARTITION BY rep_id, cus_id, pdt_id, sale_date, quantity, currency, total)
QUALIFY txn_id > first_txn_id
