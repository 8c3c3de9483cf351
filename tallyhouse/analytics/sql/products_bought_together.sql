WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY pdt_id) AS holders
    FROM (SELECT DISTINCT cus_id, date_trunc('month', sale_date) AS month, pdt_id FROM {{purchases}})
    SEMI JOIN stored_products USING (pdt_id)
)
SELECT a.pdt_id AS pdt_a, b.pdt_id AS pdt_b, count(*) AS baskets,
       a.holders AS baskets_a, b.holders AS baskets_b,
       count(*) * (SELECT count(DISTINCT (cus_id, month)) FROM items) / (a.holders * b.holders)
           AS lift
FROM items a JOIN items b ON a.cus_id = b.cus_id AND a.month = b.month AND a.pdt_id < b.pdt_id
GROUP BY a.pdt_id, b.pdt_id, a.holders, b.holders
