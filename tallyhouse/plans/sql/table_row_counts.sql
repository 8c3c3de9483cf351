SELECT 'reps' AS table_name, count(*) AS row_count FROM stored_reps
UNION ALL SELECT 'products', count(*) FROM stored_products
UNION ALL SELECT 'customers', count(*) FROM stored_customers
UNION ALL SELECT 'sales', count(*) FROM stored_sales
UNION ALL SELECT 'product_facts', count(*) FROM {{build_product_facts}}
UNION ALL SELECT 'rep_facts', count(*) FROM {{build_rep_facts}}
