WITH files AS (
    SELECT 'reps' AS feed, *, regexp_matches(file_name, 'Reps.*\.xml') AS matches FROM rep_files
    UNION ALL
    SELECT 'txns', *, regexp_matches(file_name, 'SalesTxn.*\.xml') FROM txn_files
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY feed, matches ORDER BY file_name) AS place FROM files
)
SELECT feed, file_name,
       CASE WHEN NOT matches THEN 'ignored' WHEN feed = 'txns' OR place = 1 THEN 'read'
            ELSE 'skipped' END AS status,
       CASE WHEN status = 'read' THEN place END AS load_order, strlen(body) AS size_bytes
FROM placed
