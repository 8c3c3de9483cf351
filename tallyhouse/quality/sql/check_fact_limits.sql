SELECT *
FROM (
    SELECT 'product_facts' AS fact_table, pdt_id AS member_id, year, quarter, region, unnest([
        CASE WHEN pdt_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'pdt_id' END,
        CASE WHEN length(product_name) > 50 THEN 'product_name' END,
        CASE WHEN year NOT BETWEEN 1901 AND 2155 THEN 'year' END,
        CASE WHEN length(region) > 50 THEN 'region' END,
        CASE WHEN abs(total_sales) > 99999999.99 THEN 'total_sales' END,
        CASE WHEN total_units NOT BETWEEN -2147483648 AND 2147483647 THEN 'total_units' END
    ]) AS column_name
    FROM {{build_product_facts}}
    UNION ALL
    SELECT 'rep_facts', rep_id, year, quarter, NULL, unnest([
        CASE WHEN rep_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'rep_id' END,
        CASE WHEN length(rep_name) > 50 THEN 'rep_name' END,
        CASE WHEN year NOT BETWEEN 1901 AND 2155 THEN 'year' END,
        CASE WHEN total_transactions > 2147483647 THEN 'total_transactions' END,
        CASE WHEN abs(total_sold_amount) > 99999999.99 THEN 'total_sold_amount' END,
        CASE WHEN abs(average_sold_amount) > 99999999.99 THEN 'average_sold_amount' END
    ])
    FROM {{build_rep_facts}}
)
WHERE column_name IS NOT NULL
