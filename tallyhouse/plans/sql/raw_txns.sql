SELECT file_name, pos, arrived_at, txn_ref, rep_ref, customer, country,
       sale.sale_date AS sale_date, sale.product AS product, sale.qty AS qty,
       sale.total.amount AS amount, sale.total.currency AS currency
FROM txn_records
