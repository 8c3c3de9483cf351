SELECT * REPLACE (figure::DECIMAL(18, 2) AS figure)
FROM (
    SELECT 'top_reps', rep_name, NULL, year, NULL, total_sales FROM {{top_reps_by_year}}
    UNION ALL
    SELECT 'quarterly_sales', product_name, NULL, year, quarter, total_quarterly_sales
    FROM {{quarterly_product_sales}}
    UNION ALL
    SELECT 'region_units', product_name, region, NULL, NULL, units_sold
    FROM {{units_by_product_region}}
    UNION ALL
    SELECT 'average_sale', rep_name, NULL, year, NULL, avg_yearly_sales FROM {{avg_sale_by_rep_year}}
) sections(section, subject, region, year, quarter, figure)
