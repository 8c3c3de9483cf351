WITH sold AS (
    SELECT pdt_id, product AS product_name, month(sale_date) AS month, quantity
    FROM stored_sales JOIN stored_products USING (pdt_id)
    WHERE sale_date IS NOT NULL AND quantity > 0
), months AS (
    SELECT pdt_id, product_name, month::INT AS month, sum(quantity)::BIGINT AS units
    FROM (
        SELECT * FROM sold
        UNION ALL
        SELECT *, unnest(range(1, 13)), 0 FROM (SELECT DISTINCT pdt_id, product_name FROM sold)
    )
    GROUP BY ALL
)
SELECT *, 12 * units / sum(units) OVER product AS seasonal_index,
       units = max(units) OVER product AS is_peak
FROM months
WINDOW product AS (PARTITION BY pdt_id)
