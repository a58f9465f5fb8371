-- Each sheet's distinct keys ranked by first row and cut into batches of 1000.
WITH k AS (
  SELECT sheet, coalesce(so_name, CAST(record_id AS VARCHAR)) AS key, MIN(row_num) AS first_row FROM worklists
  WHERE coalesce(so_name, CAST(record_id AS VARCHAR)) IS NOT NULL GROUP BY 1, 2),
r AS (SELECT sheet, key, row_number() OVER (PARTITION BY sheet ORDER BY first_row, key) AS rank FROM k),
b AS (SELECT *, (rank - 1) // 1000 + 1 AS batch_no FROM r)
SELECT sheet, key, CAST(rank AS BIGINT) AS rank, CAST(batch_no AS BIGINT) AS batch_no,
       COUNT(*) OVER (PARTITION BY sheet, batch_no) AS batch_size
FROM b
