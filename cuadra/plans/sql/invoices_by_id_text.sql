-- Sale orders linked to the move named first in their invoice id text.
SELECT o.name AS order_name, m.id AS move_id, m.invoice_partner_display_name, m.amount_total AS invoice_total
FROM sale_orders o JOIN moves m ON m.id = TRY_CAST(NULLIF(regexp_extract(o.invoice_ids, '(\d+)', 1), '') AS BIGINT)
