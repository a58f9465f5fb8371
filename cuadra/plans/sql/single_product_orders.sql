-- Orders with exactly one distinct product besides shipping, and its unrounded unit price.
SELECT order_name, MAX(product_id) AS product_id, CAST(SUM(product_qty) AS DECIMAL(28,4)) AS product_qty,
       CASE WHEN SUM(product_qty) = 0 THEN NULL
            ELSE CAST(SUM(price_total) AS DOUBLE) / CAST(SUM(product_qty) AS DOUBLE) END AS unit_price
FROM order_lines WHERE product_id IS NOT NULL AND product_id <> 1
GROUP BY order_name HAVING COUNT(DISTINCT product_id) = 1
