-- Trial run: the first 50 candidates of full individual payment refunds by refund date.
WITH ro AS (
  SELECT p.order_id, SUM(p.refunded_amt) AS refunded, SUM(p.shipping_amt) AS shipping,
         MAX(p.payment_date_last_modified) AS last_refund
  FROM payments p JOIN order_items i ON p.order_id = i.order_id
  WHERE p.refunded_amt > 0 AND i.pack_id = 'None' AND CAST(p.payment_date_last_modified AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-12-31' GROUP BY p.order_id),
rp AS (
  SELECT i.pack_id, SUM(p.refunded_amt) AS refunded, SUM(p.shipping_amt) AS shipping,
         MAX(p.payment_date_last_modified) AS last_refund
  FROM order_items i JOIN payments p ON p.order_id = i.order_id
  WHERE p.refunded_amt > 0 AND i.pack_id IS NOT NULL AND i.pack_id <> 'None' AND CAST(p.payment_date_last_modified AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-12-31' GROUP BY i.pack_id),
a AS (
  SELECT so.name AS order_name,
         CASE WHEN ro.order_id IS NOT NULL THEN ro.refunded ELSE rp.refunded END AS R,
         CASE WHEN ro.order_id IS NOT NULL THEN ro.refunded - ro.shipping ELSE rp.refunded - rp.shipping END AS N,
         CAST(CASE WHEN ro.order_id IS NOT NULL THEN ro.last_refund ELSE rp.last_refund END AS DATE) AS refund_date
  FROM sale_orders so LEFT JOIN ro ON so.channel_order_id = ro.order_id LEFT JOIN rp ON so.yuju_pack_id = rp.pack_id
  WHERE ro.order_id IS NOT NULL OR rp.pack_id IS NOT NULL),
c AS (
  SELECT DISTINCT a.order_name, m.id AS invoice_id, a.refund_date FROM a JOIN moves m ON m.invoice_origin = a.order_name
  WHERE (abs(a.R - m.amount_total) < 1 OR abs(a.N - m.amount_total) < 1) AND NOT EXISTS (SELECT 1 FROM moves x WHERE upper(x.name) LIKE '%RINV%' AND x.invoice_origin = a.order_name))
SELECT CAST(row_number() OVER (ORDER BY refund_date, order_name, invoice_id) AS INTEGER) AS rank, order_name, invoice_id,
       refund_date
FROM c ORDER BY refund_date, order_name, invoice_id LIMIT 50
