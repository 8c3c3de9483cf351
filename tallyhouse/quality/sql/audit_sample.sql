SELECT txn_id, region, year, total, count(*) OVER (PARTITION BY region, year) AS stratum_sales,
       stratum_sales / least(stratum_sales, 25) AS weight
FROM {{sales_of_reps}}
QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY sha256('audit:' || txn_id)) <= 25
