SELECT t.customer, t.country AS feed_country, c.cus_id, c.country AS stored_country,
       count(*) AS records, min(file_name) AS first_file
FROM txn_records t
JOIN (
    SELECT * FROM stored_customers QUALIFY cus_id = min(cus_id) OVER (PARTITION BY customer)
) c USING (customer)
WHERE t.customer != '' AND t.country != '' AND NOT EXISTS (
    SELECT 1 FROM stored_customers s WHERE s.customer = t.customer AND s.country = t.country
)
GROUP BY ALL
