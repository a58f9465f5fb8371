-- Whether each order is an exact item of its first-id invoice's origin list.
SELECT o.name AS order_name, m.id AS move_id,
       coalesce(list_contains(string_split(m.invoice_origin, ', '), o.name), FALSE) AS in_origin
FROM sale_orders o JOIN moves m ON m.id = TRY_CAST(NULLIF(regexp_extract(o.invoice_ids, '(\d+)', 1), '') AS BIGINT)
