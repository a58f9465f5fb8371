-- Requests of the global-invoice work list classified against the orders.
WITH r AS (SELECT DISTINCT so_name FROM worklists WHERE sheet = 'global_invoice' AND so_name IS NOT NULL)
SELECT r.so_name,
       CASE WHEN o.name IS NULL THEN 'not_found' WHEN o.state <> 'done' THEN 'wrong_state'
            WHEN o.invoice_count >= 1 THEN 'already_invoiced' ELSE 'eligible' END AS outcome
FROM r LEFT JOIN sale_orders o ON o.name = r.so_name
