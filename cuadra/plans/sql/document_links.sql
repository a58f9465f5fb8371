WITH named AS (
  SELECT DISTINCT o.name AS order_name, m.id AS move_id
  FROM (SELECT id, unnest(string_split(invoice_origin, ', ')) AS item FROM moves WHERE move_type IN ('out_invoice', 'out_refund')) m
  JOIN sale_orders o ON o.name = m.item),
listed AS (
  SELECT DISTINCT name AS order_name, try_cast(item AS BIGINT) AS move_id
  FROM (SELECT name, unnest(regexp_extract_all(invoice_ids, '[0-9]+')) AS item FROM sale_orders) WHERE try_cast(item AS BIGINT) IS NOT NULL)
SELECT order_name, move_id,
       CASE WHEN n.order_name IS NOT NULL AND l.order_name IS NOT NULL THEN 'linked' WHEN n.order_name IS NOT NULL THEN 'not_listed'
            WHEN m.id IS NOT NULL THEN 'not_named' ELSE 'missing' END AS status, m.move_type, m.state
FROM named n FULL JOIN listed l USING (order_name, move_id) LEFT JOIN moves m ON m.id = move_id
