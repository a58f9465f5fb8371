-- Fiscal documents matched to Walmart orders by folio, one row per UUID.
WITH m AS (
  SELECT uuid, order_name, fecha FROM (
    SELECT upper(trim(d.uuid, ' 	
')) AS uuid, o.name AS order_name, d.fecha,
           row_number() OVER (PARTITION BY upper(trim(d.uuid, ' 	
')) ORDER BY d.fecha, o.name) AS rn
    FROM fiscal_docs d JOIN sale_orders o ON d.folio = o.channel_order_reference
    WHERE lower(o.channel) LIKE '%walmart%' AND lower(o.team_name) LIKE '%walmart%'
      AND o.state NOT IN ('draft', 'sent', 'cancel')) WHERE rn = 1)
SELECT uuid, order_name, fecha FROM m
