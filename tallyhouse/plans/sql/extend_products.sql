SELECT *, false AS is_new FROM stored_products
UNION ALL
SELECT (SELECT coalesce(max(pdt_id), 0) FROM stored_products)
           + row_number() OVER (ORDER BY min(place)),
       product, true
FROM {{accepted_txns}} ANTI JOIN stored_products USING (product)
WHERE product IS NOT NULL
GROUP BY product
