WITH sold AS (
  SELECT *, CASE WHEN lower(channel) LIKE '%mercado libre%' THEN 'ml' WHEN lower(channel) LIKE '%amazon%' THEN 'az' END AS source
  FROM sale_orders WHERE state IN ('sale', 'done')),
keys AS (
  SELECT id, channel_order_id AS k FROM sold WHERE source = 'ml'
  UNION
  SELECT s.id, i.order_id FROM sold s JOIN order_items i ON i.pack_id = s.yuju_pack_id WHERE s.source = 'ml' AND i.pack_id NOT IN ('', 'None')),
money AS (
  SELECT k.id, sum(p.paid_amt) AS collected, sum(p.shipping_amt) AS shipping
  FROM keys k JOIN (SELECT DISTINCT * FROM payments) p ON p.order_id = k.k GROUP BY k.id
  UNION ALL
  SELECT s.id, sum(r.total - r.tarifas_de_amazon), 0
  FROM sold s JOIN (SELECT DISTINCT * FROM settlements) r ON r.order_id = s.channel_order_id AND r.tipo = 'Pedido' WHERE s.source = 'az' GROUP BY s.id)
SELECT s.name AS order_name,
       CASE WHEN m.id IS NULL THEN 'uncollected'
            WHEN abs(collected - amount_total) <= 1 OR abs(collected - shipping - amount_total) <= 1 THEN 'balanced'
            WHEN collected < amount_total THEN 'short' ELSE 'excess' END AS status,
       amount_total AS order_total, coalesce(collected, 0) AS collected, coalesce(shipping, 0) AS shipping
FROM sold s LEFT JOIN money m ON m.id = s.id WHERE s.source IS NOT NULL
