-- Partial notes for marketplace orders refunded by whole units of a SKU, billed globally.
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
att AS (
  SELECT so.name AS order_name,
         CASE WHEN ro.order_id IS NOT NULL THEN ro.refunded ELSE rp.refunded END AS R,
         CASE WHEN ro.order_id IS NOT NULL THEN ro.refunded - ro.shipping ELSE rp.refunded - rp.shipping END AS N,
         CAST(CASE WHEN ro.order_id IS NOT NULL THEN ro.last_refund ELSE rp.last_refund END AS DATE) AS refund_date
  FROM sale_orders so LEFT JOIN ro ON so.channel_order_id = ro.order_id LEFT JOIN rp ON so.yuju_pack_id = rp.pack_id
  WHERE ro.order_id IS NOT NULL OR rp.pack_id IS NOT NULL),
srf AS (
  SELECT order_id, SUM(-(total - tarifas_de_amazon)) AS R,
         MAX(CAST(CASE WHEN regexp_full_match(fecha, '\d{1,2}/\d{1,2}/\d{4}')
                       THEN try_strptime(fecha, '%d/%m/%Y') END AS DATE)) AS refund_date
  FROM settlements
  WHERE -(total - tarifas_de_amazon) > 0
    AND CAST(CASE WHEN regexp_full_match(fecha, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(fecha, '%d/%m/%Y') END AS DATE)
        BETWEEN DATE '2023-07-01' AND DATE '2024-12-31'
  GROUP BY order_id),
sra AS (SELECT o.name AS order_name, s.R, CAST(NULL AS DECIMAL(28,2)) AS N, s.refund_date
        FROM sale_orders o JOIN srf s ON o.channel_order_id = s.order_id),
rinv AS (SELECT DISTINCT invoice_origin FROM moves WHERE upper(name) LIKE '%RINV%' AND invoice_origin IS NOT NULL),
live AS (SELECT DISTINCT invoice_origin FROM moves WHERE move_type = 'out_refund' AND state <> 'cancel'
         AND invoice_origin IS NOT NULL), pairs AS (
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
  FROM skuref r JOIN up ON up.order_name = r.order_name AND up.default_code = r.sku_id),
fp AS (SELECT order_name, product_id, price_unit FROM (
  SELECT order_name, product_id, price_unit, row_number() OVER (PARTITION BY order_name, product_id ORDER BY sequence, id) AS rn
  FROM order_lines WHERE product_id IS NOT NULL) WHERE rn = 1),
pairs_ok AS (
  SELECT a.order_name, a.R, m.id AS move_id, m.name AS invoice_name, m.l10n_mx_edi_cfdi_uuid AS uuid, m.invoice_origin
  FROM att a JOIN sale_orders o ON o.name = a.order_name JOIN moves m ON m.id = TRY_CAST(NULLIF(regexp_extract(o.invoice_ids, '(\d+)', 1), '') AS BIGINT) AND m.invoice_partner_display_name = 'PÚBLICO EN GENERAL'
  WHERE o.amount_total - a.R > 1 AND o.amount_total - a.N > 1 AND abs(m.amount_total - o.amount_total) > 1 AND NOT EXISTS (SELECT 1 FROM rinv WHERE rinv.invoice_origin = a.order_name)),
cand AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_name ORDER BY move_id) AS rn FROM pairs_ok) WHERE rn = 1),
rows AS (
  SELECT c.*, x.product_id, x.refunded AS refunded_x, x.qty AS quantity FROM cand c
  JOIN matches x ON x.order_name = c.order_name WHERE x.qty = floor(x.qty) AND x.qty BETWEEN 1 AND 20),
priced AS (
  SELECT r.*, fp.price_unit AS price_unit,
         CASE WHEN NOT coalesce(list_contains(string_split(r.invoice_origin, ', '), r.order_name), FALSE) THEN 'not_in_origin'
              WHEN r.order_name IN (SELECT invoice_origin FROM live) THEN 'has_credit_note' ELSE 'created' END AS outcome
  FROM rows r LEFT JOIN fp ON fp.order_name = r.order_name AND fp.product_id = r.product_id),
tot AS (SELECT order_name, SUM(round(quantity * price_unit * 1.16, 2)) AS note_total FROM priced GROUP BY order_name)
SELECT p.order_name, p.product_id, p.outcome, p.move_id AS invoice_id, p.invoice_name,
       CAST(p.refunded_x AS DECIMAL(28,2)) AS refunded, CAST(p.quantity AS DECIMAL(20,2)) AS quantity, p.price_unit,
       CASE WHEN outcome = 'created' THEN DATE '2025-01-15' END AS note_date,
       CASE WHEN outcome = 'created' THEN 'Reversión de: ' || p.invoice_name END AS ref,
       CASE WHEN outcome = 'created' THEN '03|' || p.uuid END AS l10n_mx_edi_origin,
       CASE WHEN outcome = 'created' THEN CAST(t.note_total AS DECIMAL(18,2)) END AS note_total
FROM priced p JOIN tot t ON t.order_name = p.order_name
