SELECT s.*, year(sale_date)::INT AS year, 'Q' || quarter(sale_date) AS quarter,
       first_name || ' ' || last_name AS rep_name, territory AS region, commission
FROM stored_sales s JOIN stored_reps USING (rep_id)
