-- Invoices whose live credit notes exceed the invoice by more than 1.
WITH c AS (SELECT reversed_entry_id, SUM(amount_total) AS credited, COUNT(*) AS n_notes FROM moves
           WHERE move_type = 'out_refund' AND state <> 'cancel' AND reversed_entry_id IS NOT NULL
           GROUP BY reversed_entry_id)
SELECT m.id AS invoice_id, m.amount_total AS invoice_total, CAST(c.credited AS DECIMAL(28,2)) AS credited, c.n_notes
FROM c JOIN moves m ON m.id = c.reversed_entry_id WHERE c.credited > m.amount_total + 1
