SELECT file_name, pos,
       (SELECT coalesce(max(txn_id), 0) FROM {{load_next_batch}})
           + row_number() OVER (ORDER BY file_name, pos) AS txn_id,
       rep_id, customer, product, sale_date, quantity, total
FROM {{typed_txns}}
ANTI JOIN stored_reps USING (rep_id)
SEMI JOIN {{typed_reps}} USING (rep_id)
