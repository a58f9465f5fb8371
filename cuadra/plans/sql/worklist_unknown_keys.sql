-- Work-list rows whose key is empty or names no order or move.
SELECT w.sheet, w.row_num, w.so_name, w.record_id,
       CASE WHEN (w.sheet IN ('global_invoice', 'sync_delivered') AND (w.so_name IS NULL OR w.so_name = ''))
              OR (w.sheet NOT IN ('global_invoice', 'sync_delivered') AND w.record_id IS NULL)
            THEN 'empty' ELSE 'unknown' END AS reason
FROM worklists w
WHERE CASE WHEN w.sheet IN ('global_invoice', 'sync_delivered')
           THEN w.so_name IS NULL OR w.so_name = '' OR w.so_name NOT IN (SELECT name FROM sale_orders)
           ELSE w.record_id IS NULL OR w.record_id NOT IN (SELECT id FROM moves) END
