-- The sale order of each fiscal document: by its own reference, by cross-reference, or by the folio bridge.
WITH d AS (SELECT upper(trim(uuid, E' \t\n\r')) AS uuid, folio, fecha FROM fiscal_docs),
r AS (
  SELECT d.*, 1 AS p, o.name FROM d JOIN sale_orders o ON d.folio = o.channel_order_reference
  UNION ALL
  SELECT d.*, 2, o.name FROM d JOIN order_xref x ON d.folio = x.marketplace_order_id JOIN sale_orders o ON o.name = x.order_name
  UNION ALL
  SELECT d.*, 3, o.name FROM d JOIN order_xref x ON d.folio = x.serie
  JOIN order_xref y ON y.marketplace_order_id = x.marketplace_order_id JOIN sale_orders o ON o.name = y.order_name
  UNION ALL
  SELECT d.*, 4, NULL FROM d)
SELECT uuid, ['folio', 'xref', 'bridge', 'none'][p] AS route, name AS order_name, fecha
FROM r WHERE uuid <> '' QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY p, fecha, name) = 1
