WITH fields AS (
    SELECT file_name,
           unnest(['rep_ref', 'customer', 'country', 'sale_date', 'product', 'qty', 'amount',
                   'currency']) AS field,
           unnest([r.rep_ref, r.customer, r.country, r.sale_date, r.product, r.qty, r.amount,
                   r.currency]) AS text,
           unnest([t.rep_id IS NULL, false, false, t.sale_date IS NULL, false, t.quantity IS NULL,
                   t.total IS NULL, false]) AS lost
    FROM {{raw_txns}} r JOIN {{typed_txns}} t USING (file_name, pos)
)
SELECT file_name, field, count(*) AS records,
       count(*) FILTER (text IS NULL OR text = '') AS missing,
       count(*) FILTER (text != '' AND lost) AS unreadable,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded
FROM fields
GROUP BY file_name, field
