-- One row per unit to invoice.
WITH u AS (
  SELECT l.id AS line_id, l.order_name, l.product_id, l.sequence, l.price_unit,
         CASE WHEN round_even(l.qty_delivered, 0) = 0 THEN round_even(l.product_uom_qty, 0)
              ELSE round_even(l.qty_delivered, 0) END AS n
  FROM order_lines l WHERE l.product_id IS NOT NULL),
units AS (
  SELECT line_id, CAST(g.unit_no AS INTEGER) AS unit_no, order_name, product_id, sequence, price_unit
  FROM u, LATERAL (SELECT unnest(range(1, CAST(n AS BIGINT) + 1)) AS unit_no) g WHERE n > 0)
SELECT line_id, unit_no, order_name, product_id FROM units
