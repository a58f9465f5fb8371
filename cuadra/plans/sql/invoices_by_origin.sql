-- Moves linked to sale orders by exact origin text.
SELECT m.id AS move_id, o.name AS order_name, m.move_type, m.state, m.amount_total AS invoice_total,
       o.amount_total AS order_total
FROM moves m JOIN sale_orders o ON m.invoice_origin = o.name
