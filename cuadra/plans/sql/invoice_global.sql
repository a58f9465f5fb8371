-- Global-invoice work list: outcome per distinct key, amounts of included orders at delivered quantity.
WITH r AS (SELECT DISTINCT so_name FROM worklists WHERE sheet = 'global_invoice' AND so_name IS NOT NULL),
c AS (
  SELECT r.so_name, CASE WHEN o.name IS NULL THEN 'not_found' WHEN o.state <> 'done' THEN 'wrong_state'
                         WHEN o.invoice_count >= 1 THEN 'already_invoiced' ELSE 'included' END AS outcome
  FROM r LEFT JOIN sale_orders o ON o.name = r.so_name),
l AS (
  SELECT order_name, CAST(CAST(sign(CAST(qty_delivered * 10000 AS HUGEINT) * CAST(price_unit * 1000000 AS HUGEINT) * CAST((100 - coalesce(discount, 0)) * 100 AS HUGEINT)) * ((2 * abs(CAST(qty_delivered * 10000 AS HUGEINT) * CAST(price_unit * 1000000 AS HUGEINT) * CAST((100 - coalesce(discount, 0)) * 100 AS HUGEINT)) + CAST(1000000000000 AS HUGEINT)) // CAST(2000000000000 AS HUGEINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS u, tax_id
  FROM order_lines WHERE product_id IS NOT NULL),
t AS (
  SELECT order_name, SUM(u) AS u, SUM(CASE WHEN len(tax_id) > 0 THEN round(u * 0.16, 2) ELSE 0 END) AS tx
  FROM l GROUP BY order_name)
SELECT c.so_name, c.outcome,
       CASE WHEN c.outcome = 'included' THEN CAST(coalesce(t.u, 0) AS DECIMAL(28,2)) END AS untaxed,
       CASE WHEN c.outcome = 'included' THEN CAST(coalesce(t.u, 0) + coalesce(t.tx, 0) AS DECIMAL(28,2)) END AS total
FROM c LEFT JOIN t ON t.order_name = c.so_name
