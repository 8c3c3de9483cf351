SELECT cus_id, sum(total)::BIGINT AS total_amount, row_number() OVER ranking AS place,
       (sum(sum(total)) OVER ranking)::BIGINT AS cumulative_amount,
       sum(sum(total)) OVER ranking / sum(sum(total)) OVER () AS cumulative_share
FROM stored_sales JOIN stored_customers USING (cus_id)
GROUP BY cus_id
HAVING sum(total) > 0
WINDOW ranking AS (ORDER BY sum(total) DESC, cus_id)
