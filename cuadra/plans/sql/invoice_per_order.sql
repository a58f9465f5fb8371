-- One invoice per Linio order with a matched document, stamped with its first document.
WITH m AS (
  SELECT uuid, order_name, fecha FROM (
    SELECT upper(trim(d.uuid, ' 	
')) AS uuid, o.name AS order_name, d.fecha,
           row_number() OVER (PARTITION BY upper(trim(d.uuid, ' 	
')) ORDER BY d.fecha, o.name) AS rn
    FROM fiscal_docs d JOIN sale_orders o ON d.folio = o.channel_order_reference
    WHERE lower(o.channel) LIKE '%linio%' AND lower(o.team_name) LIKE '%linio%'
      AND o.state NOT IN ('draft', 'sent', 'cancel')) WHERE rn = 1),
f AS (SELECT order_name, uuid, fecha FROM (
  SELECT *, row_number() OVER (PARTITION BY order_name ORDER BY fecha, uuid) AS rn FROM m) WHERE rn = 1),
c AS (
  SELECT f.*, o.payment_term_id, CASE WHEN o.state <> 'done' THEN 'wrong_state'
         WHEN o.invoice_count >= 1 THEN 'already_invoiced' ELSE 'invoiced' END AS outcome
  FROM f JOIN sale_orders o ON o.name = f.order_name),
l AS (
  SELECT order_name, CAST(CAST(sign(CAST(product_qty * 10000 AS HUGEINT) * CAST(price_unit * 1000000 AS HUGEINT) * CAST((100 - coalesce(discount, 0)) * 100 AS HUGEINT)) * ((2 * abs(CAST(product_qty * 10000 AS HUGEINT) * CAST(price_unit * 1000000 AS HUGEINT) * CAST((100 - coalesce(discount, 0)) * 100 AS HUGEINT)) + CAST(1000000000000 AS HUGEINT)) // CAST(2000000000000 AS HUGEINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS u, tax_id
  FROM order_lines WHERE product_id IS NOT NULL),
t AS (
  SELECT order_name, SUM(u) AS u, SUM(CASE WHEN len(tax_id) > 0 THEN round(u * 0.16, 2) ELSE 0 END) AS tx
  FROM l GROUP BY order_name)
SELECT c.order_name, c.outcome,
       CASE WHEN c.outcome = 'invoiced' THEN c.uuid END AS uuid,
       CASE WHEN c.outcome = 'invoiced' THEN CAST(c.fecha AS DATE) END AS invoice_date,
       CASE WHEN c.outcome = 'invoiced' THEN CAST(coalesce(t.u, 0) AS DECIMAL(28,2)) END AS amount_untaxed,
       CASE WHEN c.outcome = 'invoiced' THEN CAST(coalesce(t.u, 0) + coalesce(t.tx, 0) AS DECIMAL(28,2)) END AS amount_total,
       CASE WHEN c.outcome = 'invoiced' THEN c.payment_term_id END AS payment_term_id
FROM c LEFT JOIN t ON t.order_name = c.order_name
