WITH final_reps AS MATERIALIZED {{latest_reps}},
new_sales AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY coalesce(rep_id NOT IN (SELECT rep_id FROM stored_reps) AND rep_id IS NOT NULL, false),
                 file_name, pos) AS place
    FROM {{typed_txns}}
    WHERE rep_id IS NULL OR rep_id IN (SELECT rep_id FROM final_reps)
),
final_products AS MATERIALIZED (
    FROM stored_products
    UNION ALL
    SELECT (SELECT coalesce(max(pdt_id), 0) FROM stored_products)
               + row_number() OVER (ORDER BY min(place)), product
    FROM new_sales ANTI JOIN stored_products USING (product)
    WHERE product IS NOT NULL
    GROUP BY product
),
final_sales AS MATERIALIZED (
    SELECT rep_id, pdt_id, sale_date, quantity, total FROM stored_sales
    UNION ALL
    SELECT rep_id, pdt_id, sale_date, quantity, total
    FROM new_sales
    LEFT JOIN (SELECT product, min(pdt_id) AS pdt_id FROM final_products GROUP BY ALL) USING (product)
)
FROM (
    WITH stored_sales AS (FROM final_sales), stored_reps AS (FROM final_reps),
         stored_products AS (FROM final_products)
    FROM {{publish_facts_to_database}}
)
