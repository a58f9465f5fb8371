-- Refund totals per order or pack and SKU, with the refund to unit-price ratio.
WITH pairs AS (
  SELECT p.order_id, i.pack_id, i.sku_id, i.sku_unit_price, p.refunded_amt, p.paid_amt, p.shipping_amt,
         p.payment_date_last_modified AS ts
  FROM payments p JOIN order_items i ON p.order_id = i.order_id
  WHERE p.refunded_amt > 0 AND CAST(p.payment_date_last_modified AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-12-31'),
lv AS (
  SELECT 'order' AS level, order_id AS ref_key, sku_id, sku_unit_price, refunded_amt, paid_amt, shipping_amt, ts
  FROM pairs WHERE pack_id = 'None'
  UNION ALL
  SELECT 'pack', pack_id, sku_id, sku_unit_price, refunded_amt, paid_amt, shipping_amt, ts
  FROM pairs WHERE pack_id IS NOT NULL AND pack_id <> 'None'),
g AS (
  SELECT level, ref_key, sku_id, SUM(refunded_amt) AS r, SUM(paid_amt) AS pd, SUM(shipping_amt) AS sh,
         MAX(ts) AS last_refund, SUM(sku_unit_price) AS u
  FROM lv GROUP BY level, ref_key, sku_id)
SELECT level, ref_key, sku_id, CAST(r AS DECIMAL(28,2)) AS refunded, CAST(pd AS DECIMAL(28,2)) AS paid,
       CAST(sh AS DECIMAL(28,2)) AS shipping, last_refund, CAST(u AS DECIMAL(28,2)) AS unit_price_sum,
       CASE WHEN u = 0 THEN NULL ELSE CAST(r AS DOUBLE) / CAST(u AS DOUBLE) END AS ratio,
       CASE WHEN u = 0 OR u IS NULL THEN NULL
            ELSE CAST((2 * CAST(r * 100 AS HUGEINT) + CAST(u * 100 AS HUGEINT))
                      // (2 * CAST(u * 100 AS HUGEINT)) AS BIGINT) END AS ratio_rounded
FROM g
