-- November 2023 Mercado Libre orders with no global fiscal document of that month.
SELECT o.name, o.channel_order_id, o.date_order FROM sale_orders o
WHERE o.date_order >= TIMESTAMP '2023-11-01' AND o.date_order < TIMESTAMP '2023-12-01'
  AND lower(o.team_name) LIKE '%mercado libre%'
  AND NOT EXISTS (SELECT 1 FROM fiscal_docs d WHERE d.serie = 'PGA' AND d.fecha >= TIMESTAMP '2023-11-01'
                  AND d.fecha < TIMESTAMP '2023-12-01' AND d.folio = o.channel_order_id)
