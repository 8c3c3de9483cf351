WITH files AS (
    SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS records,
           list([txn_ref, rep_ref, customer, country, sale_date, product, qty, amount, currency]
                ORDER BY pos) AS content
    FROM {{raw_txns}}
    GROUP BY file_name
)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file,
       records
FROM files
QUALIFY file_name != original_file
