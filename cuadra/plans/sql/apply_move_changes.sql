-- Moves after re-dating drafts, setting terms and posting drafts, in that order.
WITH rd AS (SELECT DISTINCT record_id FROM worklists WHERE sheet = 'redate_drafts' AND record_id IS NOT NULL),
st AS (SELECT DISTINCT record_id FROM worklists WHERE sheet = 'set_payment_term' AND record_id IS NOT NULL),
po AS (SELECT DISTINCT record_id FROM worklists WHERE sheet = 'post_invoices' AND record_id IS NOT NULL)
SELECT m.id,
       CASE WHEN m.id IN (SELECT record_id FROM po) AND m.state = 'draft' THEN 'posted' ELSE m.state END AS state,
       CASE WHEN m.id IN (SELECT record_id FROM rd) AND m.state = 'draft' THEN DATE '2025-01-15'
            ELSE m.invoice_date END AS invoice_date,
       CASE WHEN m.id IN (SELECT record_id FROM st) THEN CAST(1 AS BIGINT)
            WHEN m.id IN (SELECT record_id FROM rd) AND m.state = 'draft' THEN CAST(1 AS BIGINT)
            ELSE m.invoice_payment_term_id END AS invoice_payment_term_id
FROM moves m
