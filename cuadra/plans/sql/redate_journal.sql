-- Journal items of listed moves re-dated; two stock accounts keep their entry date.
WITH k AS (SELECT DISTINCT record_id FROM worklists WHERE sheet = 'set_payment_term' AND record_id IS NOT NULL)
SELECT l.id AS line_id, l.move_id, l.account_name, l.date AS old_date,
       CASE WHEN l.account_name IN ('115.05.01 Mercancías enviadas no facturadas', '501.01.01 Costo de venta')
            THEN l.date ELSE DATE '2024-06-28' END AS new_date,
       l.date_maturity AS old_maturity, DATE '2024-06-28' AS new_maturity
FROM move_lines l WHERE l.move_id IN (SELECT record_id FROM k) AND l.move_id IN (SELECT id FROM moves)
