SELECT item, label, figure::DECIMAL(18, 2) AS figure
FROM (
    SELECT 'product_facts_rows', NULL, count(*) FROM {{build_product_facts}}
    UNION ALL SELECT 'rep_facts_rows', NULL, count(*) FROM {{build_rep_facts}}
    UNION ALL SELECT 'quarter_sales', quarter, total_sales FROM {{product_sales_by_quarter}}
    UNION ALL SELECT 'best_rep', rep_name, total_sold_amount FROM {{best_rep}}
    UNION ALL SELECT 'region_units', NULL, total_units FROM {{product_units_in_region}}
) answers(item, label, figure)
