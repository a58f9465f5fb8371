-- First document per order and first attachment per invoice.
WITH m AS (
  SELECT uuid, order_name, fecha FROM (
    SELECT upper(trim(d.uuid, ' 	
')) AS uuid, o.name AS order_name, d.fecha,
           row_number() OVER (PARTITION BY upper(trim(d.uuid, ' 	
')) ORDER BY d.fecha, o.name) AS rn
    FROM fiscal_docs d JOIN sale_orders o ON d.folio = o.channel_order_reference
    WHERE lower(o.channel) LIKE '%walmart%' AND lower(o.team_name) LIKE '%walmart%'
      AND o.state NOT IN ('draft', 'sent', 'cancel')) WHERE rn = 1)
SELECT 'order_doc' AS kind, order_name AS owner, uuid AS item FROM (
  SELECT order_name, uuid, row_number() OVER (PARTITION BY order_name ORDER BY fecha, uuid) AS rn FROM m) WHERE rn = 1
UNION ALL
SELECT 'move_attachment', CAST(res_id AS VARCHAR), CAST(MIN(id) AS VARCHAR) FROM attachments
WHERE res_model = 'account.move' GROUP BY res_id
