-- Fully refunded marketplace orders on their own invoice: one draft note per posted invoice.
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
cand AS (
  SELECT DISTINCT a.order_name, a.refund_date FROM att a JOIN moves m ON m.invoice_origin = a.order_name
  WHERE (abs(a.R - m.amount_total) < 1 OR abs(a.N - m.amount_total) < 1) AND NOT EXISTS (SELECT 1 FROM rinv WHERE rinv.invoice_origin = a.order_name)),
posted AS (SELECT * FROM moves WHERE move_type = 'out_invoice' AND state = 'posted')
SELECT c.order_name, 'has_credit_note' AS outcome, CAST(NULL AS BIGINT) AS invoice_id, CAST(NULL AS VARCHAR) AS invoice_name,
       c.refund_date, CAST(NULL AS DATE) AS note_date, CAST(NULL AS VARCHAR) AS note_state, CAST(NULL AS VARCHAR) AS ref,
       CAST(NULL AS VARCHAR) AS payment_reference, CAST(NULL AS VARCHAR) AS l10n_mx_edi_origin,
       CAST(NULL AS VARCHAR) AS l10n_mx_edi_usage, CAST(NULL AS BIGINT) AS l10n_mx_edi_payment_method_id,
       CAST(NULL AS BIGINT) AS journal_id, CAST(NULL AS BIGINT) AS partner_id, CAST(NULL AS BIGINT) AS team_id,
       CAST(NULL AS DECIMAL(18,2)) AS amount_untaxed, CAST(NULL AS DECIMAL(18,2)) AS amount_total
FROM cand c WHERE c.order_name IN (SELECT invoice_origin FROM live)
UNION ALL
SELECT c.order_name, 'no_invoice', NULL, NULL, c.refund_date, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL
FROM cand c WHERE c.order_name NOT IN (SELECT invoice_origin FROM live)
  AND NOT EXISTS (SELECT 1 FROM posted p WHERE p.invoice_origin = c.order_name)
UNION ALL
SELECT c.order_name, 'created', p.id, p.name, c.refund_date, DATE '2025-01-15', 'draft', 'Reversión de: ' || p.name,
       p.name, '03|' || p.l10n_mx_edi_cfdi_uuid, 'G02', 3, p.journal_id, p.partner_id, p.team_id, p.amount_untaxed,
       p.amount_total
FROM cand c JOIN posted p ON p.invoice_origin = c.order_name
WHERE c.order_name NOT IN (SELECT invoice_origin FROM live)
