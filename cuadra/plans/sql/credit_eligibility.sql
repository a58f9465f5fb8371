-- Recheck of the global-payment candidates: not in origin, live refund, or eligible.
WITH c AS (
-- Fully refunded marketplace orders inside a public global invoice: one note with the order's lines.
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
         AND invoice_origin IS NOT NULL),
lt AS (
  SELECT order_name, SUM(round(product_uom_qty * price_unit, 2)) AS u,
         SUM(CASE WHEN len(tax_id) > 0 THEN round(round(product_uom_qty * price_unit, 2) * 0.16, 2) ELSE 0 END) AS tx
  FROM order_lines WHERE product_id IS NOT NULL GROUP BY order_name),
cand AS (
  SELECT a.order_name, a.refund_date, m.id AS invoice_id, m.name AS invoice_name, m.l10n_mx_edi_cfdi_uuid AS uuid,
         m.journal_id, m.partner_id, o.team_id, m.invoice_origin,
         coalesce(list_contains(string_split(m.invoice_origin, ', '), a.order_name), FALSE) AS in_origin,
         a.order_name IN (SELECT invoice_origin FROM live) AS has_live
  FROM att a JOIN sale_orders o ON o.name = a.order_name
  JOIN moves m ON m.id = TRY_CAST(NULLIF(regexp_extract(o.invoice_ids, '(\d+)', 1), '') AS BIGINT) AND m.invoice_partner_display_name = 'PÚBLICO EN GENERAL'
  WHERE (abs(a.R - m.amount_total) > 1 AND abs(a.N - m.amount_total) > 1 AND (abs(a.R - o.amount_total) < 1 OR abs(a.N - o.amount_total) < 1))
    AND NOT EXISTS (SELECT 1 FROM rinv WHERE rinv.invoice_origin = a.order_name)),
oc AS (SELECT *, CASE WHEN NOT in_origin THEN 'not_in_origin' WHEN has_live THEN 'has_credit_note'
                      ELSE 'created' END AS outcome FROM cand)
SELECT oc.order_name, oc.outcome, oc.invoice_id, oc.invoice_name, oc.refund_date,
       CASE WHEN outcome = 'created' THEN DATE '2025-01-15' END AS note_date,
       CASE WHEN outcome = 'created' THEN 'draft' END AS note_state,
       CASE WHEN outcome = 'created' THEN 'Reversión de: ' || invoice_name END AS ref,
       CASE WHEN outcome = 'created' THEN invoice_name END AS payment_reference,
       CASE WHEN outcome = 'created' THEN '03|' || uuid END AS l10n_mx_edi_origin,
       CASE WHEN outcome = 'created' THEN 'G02' END AS l10n_mx_edi_usage,
       CASE WHEN outcome = 'created' THEN 3 END AS l10n_mx_edi_payment_method_id,
       CASE WHEN outcome = 'created' THEN journal_id END AS journal_id,
       CASE WHEN outcome = 'created' THEN partner_id END AS partner_id,
       CASE WHEN outcome = 'created' THEN team_id END AS team_id,
       CASE WHEN outcome = 'created' THEN CAST(coalesce(lt.u, 0) AS DECIMAL(18,2)) END AS amount_untaxed,
       CASE WHEN outcome = 'created' THEN CAST(coalesce(lt.u, 0) + coalesce(lt.tx, 0) AS DECIMAL(18,2)) END AS amount_total
FROM oc LEFT JOIN lt ON lt.order_name = oc.order_name
)
SELECT order_name, invoice_id AS move_id, CASE WHEN outcome = 'created' THEN 'eligible' ELSE outcome END AS outcome
FROM c
