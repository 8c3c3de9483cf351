SELECT s.*, product AS product_name
FROM {{sales_of_reps}} s JOIN stored_products USING (pdt_id)
