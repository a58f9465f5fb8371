-- Fiscal UUIDs held by two or more moves.
SELECT upper(trim(l10n_mx_edi_cfdi_uuid, ' 	
')) AS uuid, COUNT(*) AS n_moves, list(id ORDER BY id) AS move_ids
FROM moves WHERE l10n_mx_edi_cfdi_uuid IS NOT NULL AND upper(trim(l10n_mx_edi_cfdi_uuid, ' 	
')) <> ''
GROUP BY 1 HAVING COUNT(*) >= 2
