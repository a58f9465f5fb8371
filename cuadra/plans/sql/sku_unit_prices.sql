-- Gross unit price per order and product (shipping excluded), with the product's SKU.
WITH s AS (SELECT l.order_name, pr.default_code, l.product_id, SUM(l.product_qty) AS q, SUM(l.price_total) AS t
  FROM order_lines l LEFT JOIN products pr ON pr.id = l.product_id
  WHERE l.product_id IS NOT NULL AND l.product_id <> 1
  GROUP BY l.order_name, pr.default_code, l.product_id)
SELECT order_name, default_code, product_id, CAST(q AS DECIMAL(28,4)) AS product_qty,
       CAST(CASE WHEN q = 0 OR q IS NULL THEN NULL ELSE CAST(((2 * CAST(t * 1000000 AS HUGEINT) + CAST(q * 10000 AS HUGEINT)) // (2 * CAST(q * 10000 AS HUGEINT))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(18,2)) AS unit_price
FROM s
