-- The fiscal status table after the repair: old-format rows of repaired invoices give way to one sent row each.
WITH r AS (
  SELECT m.id, (SELECT min(a.id) FROM attachments a WHERE a.res_model = 'account.move' AND a.res_id = m.id) AS att
  FROM moves m
  WHERE m.id IN (SELECT record_id FROM worklists WHERE sheet = 'repair_edi') AND coalesce(m.edi_state, '') <> 'sent'
    AND m.id IN (SELECT move_id FROM edi_docs WHERE edi_format_name = 'CFDI (3.3)'))
SELECT id AS old_id, move_id, edi_format_id, attachment_id, state FROM edi_docs
WHERE NOT (coalesce(edi_format_name, '') = 'CFDI (3.3)' AND coalesce(move_id IN (SELECT id FROM r WHERE att IS NOT NULL), false))
UNION ALL
SELECT NULL, id, 2, att, 'sent' FROM r WHERE att IS NOT NULL
