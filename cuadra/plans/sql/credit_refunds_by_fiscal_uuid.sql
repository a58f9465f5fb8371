-- Refunded orders reached from public global fiscal documents by UUID.
WITH d AS (SELECT DISTINCT upper(trim(uuid, ' 	
')) AS uuid FROM fiscal_docs WHERE serie = 'PGA'),
dm AS (SELECT d.uuid, m.id AS move_id FROM d JOIN moves m
       ON upper(trim(m.l10n_mx_edi_cfdi_uuid, ' 	
')) = d.uuid AND m.invoice_partner_display_name = 'PÚBLICO EN GENERAL'),
p AS (SELECT order_id, SUM(refunded_amt) AS refunded, SUM(paid_amt) AS paid FROM payments GROUP BY order_id)
SELECT o.name AS order_name, dm.move_id, dm.uuid, CAST(p.refunded AS DECIMAL(28,2)) AS refunded,
       CAST(p.paid AS DECIMAL(28,2)) AS paid
FROM dm JOIN sale_orders o ON TRY_CAST(NULLIF(regexp_extract(o.invoice_ids, '(\d+)', 1), '') AS BIGINT) = dm.move_id
JOIN p ON p.order_id = o.channel_order_id
WHERE p.refunded > 0
  AND NOT EXISTS (SELECT 1 FROM moves x WHERE upper(x.name) LIKE '%RINV%' AND x.invoice_origin = o.name)
