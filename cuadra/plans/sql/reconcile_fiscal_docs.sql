-- Every fiscal UUID issued or booked, and whether both sides agree.
WITH i AS (
  SELECT upper(trim(uuid, E' \t\n\r')) AS uuid, max(total) AS issued_total, bool_or(coalesce(estatus, '') = 'Cancelado') AS gone
  FROM fiscal_docs GROUP BY 1 HAVING upper(trim(uuid, E' \t\n\r')) <> ''),
b AS (
  SELECT upper(trim(l10n_mx_edi_cfdi_uuid, E' \t\n\r')) AS uuid, count(*) AS n, sum(amount_total) AS booked_total
  FROM moves WHERE move_type IN ('out_invoice', 'out_refund') AND state = 'posted'
  GROUP BY 1 HAVING upper(trim(l10n_mx_edi_cfdi_uuid, E' \t\n\r')) <> '')
SELECT coalesce(i.uuid, b.uuid) AS uuid,
       CASE WHEN i.uuid IS NULL THEN 'not_issued' WHEN gone AND n > 0 THEN 'cancelled_but_booked' WHEN gone THEN 'ok'
            WHEN n IS NULL THEN 'not_booked' WHEN abs(issued_total - booked_total) > 1 THEN 'amount_differs' ELSE 'ok' END AS status,
       issued_total, booked_total, coalesce(n, 0) AS n_moves
FROM i FULL JOIN b ON i.uuid = b.uuid
