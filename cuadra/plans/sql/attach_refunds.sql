-- Order-level or pack-level refunds attached to sale orders; the order level wins.
WITH ro AS (
  SELECT p.order_id, SUM(p.refunded_amt) AS refunded, SUM(p.shipping_amt) AS shipping,
         MAX(p.payment_date_last_modified) AS last_refund
  FROM payments p JOIN order_items i ON p.order_id = i.order_id
  WHERE p.refunded_amt > 0 AND i.pack_id = 'None' AND CAST(p.payment_date_last_modified AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-12-31'
  GROUP BY p.order_id),
rp AS (
  SELECT i.pack_id, SUM(p.refunded_amt) AS refunded, SUM(p.shipping_amt) AS shipping,
         MAX(p.payment_date_last_modified) AS last_refund
  FROM order_items i JOIN payments p ON p.order_id = i.order_id
  WHERE p.refunded_amt > 0 AND i.pack_id IS NOT NULL AND i.pack_id <> 'None' AND CAST(p.payment_date_last_modified AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-12-31'
  GROUP BY i.pack_id),
att AS (
  SELECT so.name AS order_name,
         CASE WHEN ro.order_id IS NOT NULL THEN 'order' ELSE 'pack' END AS level,
         CAST(CASE WHEN ro.order_id IS NOT NULL THEN ro.refunded ELSE rp.refunded END AS DECIMAL(28,2)) AS refunded,
         CAST(CASE WHEN ro.order_id IS NOT NULL THEN ro.shipping ELSE rp.shipping END AS DECIMAL(28,2)) AS shipping,
         CASE WHEN ro.order_id IS NOT NULL THEN ro.last_refund ELSE rp.last_refund END AS last_refund
  FROM sale_orders so
  LEFT JOIN ro ON so.channel_order_id = ro.order_id
  LEFT JOIN rp ON so.yuju_pack_id = rp.pack_id
  WHERE ro.order_id IS NOT NULL OR rp.pack_id IS NOT NULL)
SELECT order_name, level, refunded, shipping, CAST(refunded - shipping AS DECIMAL(28,2)) AS net, last_refund
FROM att
