-- Untaxed, tax and total of each move from its invoice lines, rounded per line.
WITH l AS (
  SELECT move_id, CAST(CAST(sign(CAST(quantity * 10000 AS HUGEINT) * CAST(price_unit * 1000000 AS HUGEINT) * CAST((100 - coalesce(discount, 0)) * 100 AS HUGEINT)) * ((2 * abs(CAST(quantity * 10000 AS HUGEINT) * CAST(price_unit * 1000000 AS HUGEINT) * CAST((100 - coalesce(discount, 0)) * 100 AS HUGEINT)) + CAST(1000000000000 AS HUGEINT)) // CAST(2000000000000 AS HUGEINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS u, tax_ids FROM move_lines
  WHERE NOT exclude_from_invoice_tab),
t AS (SELECT move_id, u, CASE WHEN len(tax_ids) > 0 THEN round(u * 0.16, 2) ELSE 0 END AS tx FROM l)
SELECT move_id, CAST(SUM(u) AS DECIMAL(28,2)) AS amount_untaxed, CAST(SUM(tx) AS DECIMAL(28,2)) AS amount_tax,
       CAST(SUM(u) + SUM(tx) AS DECIMAL(28,2)) AS amount_total
FROM t GROUP BY move_id
