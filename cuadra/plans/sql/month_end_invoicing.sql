WITH issued AS (SELECT folio FROM fiscal_docs WHERE trim(uuid) <> ''),
reached AS (
  SELECT o.name FROM sale_orders o JOIN issued i ON i.folio = o.channel_order_reference
  UNION SELECT x.order_name FROM order_xref x JOIN issued i ON i.folio = x.marketplace_order_id
  UNION SELECT x.order_name FROM order_xref x JOIN order_xref b ON b.marketplace_order_id = x.marketplace_order_id JOIN issued i ON i.folio = b.serie),
left_over AS (
  SELECT id, date_trunc('month', date_order)::DATE AS month, lower(trim(channel)) AS channel FROM sale_orders
  WHERE state = 'done' AND invoice_count < 1 AND name NOT IN (SELECT name FROM reached WHERE name IS NOT NULL)),
priced AS (
  SELECT order_id, round(qty_delivered * price_unit * (1 - discount / 100), 2) AS untaxed, len(tax_id) > 0 AS taxed
  FROM order_lines WHERE product_id IS NOT NULL)
SELECT o.month, o.channel, count(DISTINCT o.id) AS n_orders, count(p.order_id) AS n_lines, coalesce(sum(p.untaxed), 0) AS amount_untaxed,
       coalesce(sum(p.untaxed + CASE WHEN p.taxed THEN round(p.untaxed * 0.16, 2) ELSE 0 END), 0) AS amount_total
FROM left_over o LEFT JOIN priced p ON p.order_id = o.id GROUP BY o.month, o.channel
