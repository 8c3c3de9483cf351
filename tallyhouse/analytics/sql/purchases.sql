SELECT * FROM stored_sales SEMI JOIN stored_customers USING (cus_id)
WHERE sale_date IS NOT NULL AND quantity > 0
