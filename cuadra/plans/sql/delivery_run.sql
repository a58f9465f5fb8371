WITH p AS (
  SELECT *, state NOT IN ('done', 'cancel') AND id IN (SELECT record_id FROM picking_worklist WHERE record_id IS NOT NULL) AS validated FROM pickings),
per_order AS (
  SELECT o.id, o.name, count(*) FILTER (validated) AS n_validated, count(*) FILTER (NOT validated AND p.state NOT IN ('done', 'cancel')) AS n_open
  FROM p JOIN sale_orders o ON o.name = p.origin GROUP BY o.id, o.name HAVING count(*) FILTER (validated) > 0)
SELECT name AS order_name, CASE WHEN n_open = 0 THEN 'shipped' ELSE 'partly_shipped' END AS outcome, n_validated, n_open,
       CASE WHEN n_open = 0 THEN coalesce((SELECT sum(product_uom_qty - qty_delivered) FROM order_lines l WHERE l.order_id = per_order.id), 0) ELSE 0 END AS qty_change
FROM per_order
