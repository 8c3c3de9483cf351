SELECT *
FROM (
    SELECT txn_id, 'rep_id', rep_id FROM stored_sales ANTI JOIN stored_reps USING (rep_id)
    UNION ALL
    SELECT txn_id, 'cus_id', cus_id FROM stored_sales ANTI JOIN stored_customers USING (cus_id)
    UNION ALL
    SELECT txn_id, 'pdt_id', pdt_id FROM stored_sales ANTI JOIN stored_products USING (pdt_id)
) unmatched(txn_id, column_name, missing_id)
WHERE missing_id IS NOT NULL
