-- Invoice id text parsed into a list, with format and count checks.
WITH p AS (
  SELECT name, invoice_ids, invoice_count,
         CASE WHEN invoice_ids IS NULL THEN NULL
              ELSE list_transform(regexp_extract_all(invoice_ids, '(\d+)', 1), lambda x: TRY_CAST(x AS BIGINT)) END AS ids
  FROM sale_orders)
SELECT name, ids AS invoice_id_list, ids[1] AS first_invoice_id,
       invoice_ids IS NULL OR regexp_full_match(invoice_ids, '\[\s*(\d+(\s*,\s*\d+)*)?\s*\]') AS ids_ok,
       coalesce(len(ids), 0) = invoice_count AS count_ok
FROM p
