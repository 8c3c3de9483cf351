WITH visits AS (
    SELECT cus_id, sale_date, min(sale_date) OVER (PARTITION BY cus_id) AS first_sale
    FROM {{purchases}}
), sized AS (
    SELECT *, count(DISTINCT cus_id) OVER (PARTITION BY date_trunc('quarter', first_sale)) AS size
    FROM visits
)
SELECT year(first_sale)::INT AS cohort_year, 'Q' || quarter(first_sale) AS cohort_quarter,
       date_diff('quarter', first_sale, sale_date)::INT AS quarters_since,
       count(DISTINCT cus_id) AS active_customers, size AS cohort_size,
       count(DISTINCT cus_id) / size AS retention
FROM sized
GROUP BY cohort_year, cohort_quarter, quarters_since, size
