WITH priced AS (
    SELECT txn_id, pdt_id, year(sale_date)::INT AS year, total / quantity AS unit_price
    FROM stored_sales JOIN stored_products USING (pdt_id)
    WHERE sale_date IS NOT NULL AND quantity > 0 AND total > 0
), medians AS (
    SELECT pdt_id, year, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY pdt_id, year
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (pdt_id, year)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
