-- SKU refunds matched to the refunded order's product, with the refunded quantity.
WITH pairs AS (
  SELECT p.order_id, i.pack_id, i.sku_id, p.refunded_amt FROM payments p JOIN order_items i ON p.order_id = i.order_id
  WHERE p.refunded_amt > 0 AND CAST(p.payment_date_last_modified AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-12-31'),
sku AS (
  SELECT 'order' AS level, order_id AS ref_key, sku_id, SUM(refunded_amt) AS refunded FROM pairs
  WHERE pack_id = 'None' GROUP BY 2, 3
  UNION ALL
  SELECT 'pack', pack_id, sku_id, SUM(refunded_amt) FROM pairs WHERE pack_id IS NOT NULL AND pack_id <> 'None'
  GROUP BY 2, 3),
by_order AS (SELECT o.name AS order_name, s.sku_id, s.refunded FROM sale_orders o
             JOIN sku s ON s.level = 'order' AND s.ref_key = o.channel_order_id),
by_pack AS (SELECT o.name AS order_name, s.sku_id, s.refunded FROM sale_orders o
            JOIN sku s ON s.level = 'pack' AND s.ref_key = o.yuju_pack_id
            WHERE o.name NOT IN (SELECT order_name FROM by_order)),
skuref AS (SELECT * FROM by_order UNION ALL SELECT * FROM by_pack),
sup AS (
  SELECT l.order_name, pr.default_code, l.product_id, SUM(l.price_total) AS t, SUM(l.product_qty) AS q
  FROM order_lines l LEFT JOIN products pr ON pr.id = l.product_id
  WHERE l.product_id IS NOT NULL AND l.product_id <> 1 GROUP BY 1, 2, 3),
up AS (SELECT order_name, default_code, product_id,
              CASE WHEN q = 0 THEN NULL ELSE CAST(((2 * CAST(t * 1000000 AS HUGEINT) + CAST(q * 10000 AS HUGEINT))
                   // (2 * CAST(q * 10000 AS HUGEINT))) AS DECIMAL(38,0)) / 100 END AS unit_price FROM sup),
matches AS (
  SELECT r.order_name, up.product_id, r.sku_id, r.refunded, CAST(up.unit_price AS DECIMAL(18,2)) AS unit_price,
         CASE WHEN up.unit_price IS NULL OR up.unit_price = 0 THEN NULL
              ELSE CAST(((200 * CAST(r.refunded * 100 AS HUGEINT) + CAST(up.unit_price * 100 AS HUGEINT))
                   // (2 * CAST(up.unit_price * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100 END AS qty
  FROM skuref r JOIN up ON up.order_name = r.order_name AND up.default_code = r.sku_id)
SELECT order_name, product_id, sku_id, CAST(refunded AS DECIMAL(28,2)) AS refunded, unit_price,
       CAST(qty AS DECIMAL(20,2)) AS qty_refunded,
       coalesce(qty = floor(qty) AND qty BETWEEN 1 AND 20, FALSE) AS whole_units
FROM matches
