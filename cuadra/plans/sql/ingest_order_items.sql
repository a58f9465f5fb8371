-- Order items with pack flag, normalized SKU and validity.
SELECT order_id, pack_id, sku_id, CASE WHEN pack_id IS NULL THEN NULL ELSE pack_id <> 'None' END AS in_pack,
       upper(trim(sku_id, ' 	
')) AS sku_norm, order_id IS NOT NULL AND sku_id IS NOT NULL AS valid
FROM order_items
