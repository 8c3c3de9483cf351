SELECT product AS product_name, country, sum(quantity)::BIGINT AS units_sold,
       sum(total)::DECIMAL(18, 2) AS total_sales, count(DISTINCT cus_id) AS customers
FROM stored_sales JOIN stored_products USING (pdt_id) JOIN stored_customers USING (cus_id)
GROUP BY ALL
