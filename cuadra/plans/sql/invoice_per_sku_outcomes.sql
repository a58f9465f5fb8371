-- Every sale order: one row per billed product, or one row with the reason why nothing was billed.
WITH l AS (
  SELECT order_id, product_id, product_qty, len(tax_id) > 0 AS taxed,
         CAST(CAST(sign(CAST(product_qty * 10000 AS HUGEINT) * CAST(price_unit * 1000000 AS HUGEINT) * CAST((100 - coalesce(discount, 0)) * 100 AS HUGEINT)) * ((2 * abs(CAST(product_qty * 10000 AS HUGEINT) * CAST(price_unit * 1000000 AS HUGEINT) * CAST((100 - coalesce(discount, 0)) * 100 AS HUGEINT)) + CAST(1000000000000 AS HUGEINT)) // CAST(2000000000000 AS HUGEINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS u
  FROM order_lines WHERE product_id IS NOT NULL),
s AS (
  SELECT order_id, product_id, sum(product_qty) AS quantity, sum(u) AS amount_untaxed,
         sum(u + CASE WHEN taxed THEN round(u * 0.16, 2) ELSE 0 END) AS amount_total
  FROM l GROUP BY order_id, product_id),
o AS (
  SELECT id, name, CASE WHEN state <> 'done' THEN 'wrong_state' WHEN invoice_count >= 1 THEN 'already_invoiced'
                        WHEN id NOT IN (SELECT order_id FROM l) THEN 'no_product' ELSE 'invoiced' END AS outcome
  FROM sale_orders)
SELECT o.id AS order_id, product_id, name AS order_name, outcome, quantity, amount_untaxed, amount_total
FROM o LEFT JOIN s ON s.order_id = o.id AND outcome = 'invoiced'
