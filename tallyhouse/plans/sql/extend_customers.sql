WITH founding AS (
    SELECT * FROM {{accepted_txns}} ANTI JOIN stored_customers USING (customer)
    WHERE customer IS NOT NULL
    QUALIFY file_name = min(file_name) OVER (PARTITION BY customer)
)
SELECT *, false AS is_new FROM stored_customers
UNION ALL
SELECT (SELECT coalesce(max(cus_id), 0) FROM stored_customers)
           + row_number() OVER (ORDER BY min(place)),
       customer, country, true
FROM founding
GROUP BY customer, country
