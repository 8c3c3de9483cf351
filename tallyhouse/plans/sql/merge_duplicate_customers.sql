WITH members AS (
    SELECT cus_id,
           if(customer IS NULL, cus_id, min(cus_id) OVER (
               PARTITION BY regexp_replace(trim(lower(customer), ' '), ' +', ' ', 'g'), country
           )) AS survivor_id
    FROM stored_customers
)
SELECT c.cus_id, c.customer, c.country, count(DISTINCT m.cus_id) AS merged_rows,
       count(s.txn_id) AS sales, sum(s.total)::BIGINT AS total_amount
FROM members m
JOIN stored_customers c ON c.cus_id = m.survivor_id
LEFT JOIN stored_sales s ON s.cus_id = m.cus_id
GROUP BY ALL
