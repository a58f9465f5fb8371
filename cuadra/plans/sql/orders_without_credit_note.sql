-- Sale orders no credit-note-named move names as its origin.
SELECT o.name FROM sale_orders o
WHERE NOT EXISTS (SELECT 1 FROM moves m WHERE upper(m.name) LIKE '%RINV%' AND m.invoice_origin = o.name)
