WITH loaded AS MATERIALIZED (
    SELECT *, txn_id IN (
        SELECT place + (SELECT coalesce(max(txn_id), 0) FROM stored_sales)
        FROM {{accepted_txns}} SEMI JOIN {{redelivered_files}} USING (file_name)) AS removed
    FROM {{load_next_batch}} JOIN stored_reps USING (rep_id)
),
counted AS (
    SELECT 'product_facts' AS fact_table, pdt_id AS member_id, territory AS region, *
    FROM loaded SEMI JOIN {{extend_products}} USING (pdt_id)
    UNION ALL
    SELECT 'rep_facts', rep_id, NULL, * FROM loaded
),
sums AS (
    SELECT fact_table, member_id, year(sale_date)::INT AS year, 'Q' || quarter(sale_date) AS quarter,
           region, count(*) FILTER (removed) AS removed_sales,
           min(txn_id) FILTER (removed) AS first_removed_txn_id,
           sum(total)::DECIMAL(18, 2) AS amount_before, sum(total) FILTER (NOT removed) AS money,
           sum(quantity) FILTER (NOT removed) AS units, count(total) FILTER (NOT removed) AS n,
           bool_or(NOT removed) AS remains
    FROM counted
    GROUP BY ALL
)
SELECT * EXCLUDE (money, units, n, remains), money::DECIMAL(18, 2) AS amount,
       if(fact_table = 'product_facts', units, NULL)::BIGINT AS total_units,
       if(fact_table = 'rep_facts' AND remains, n, NULL) AS total_transactions,
       if(fact_table = 'rep_facts', sign(money) * ((200 * abs(money) + n) // (2 * n)) * 0.01, NULL)
           ::DECIMAL(18, 2) AS average_sold_amount
FROM sums
WHERE removed_sales > 0
