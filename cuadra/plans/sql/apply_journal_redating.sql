-- Monthly debit and credit of each account before and after listed invoices move to one date.
WITH c AS (
  SELECT account_name, debit, credit, date AS old,
         CASE WHEN move_id IN (SELECT m.id FROM moves m JOIN worklists w ON w.record_id = m.id AND w.sheet = 'set_payment_term')
                   AND account_name NOT IN ('115.05.01 Mercancías enviadas no facturadas', '501.01.01 Costo de venta')
              THEN DATE '2024-06-28' ELSE date END AS new
  FROM move_lines)
SELECT account_name, month, sum(od) AS old_debit, sum(oc) AS old_credit, sum(nd) AS new_debit, sum(nc) AS new_credit
FROM (SELECT account_name, CAST(date_trunc('month', old) AS DATE) AS month, debit AS od, credit AS oc, 0 AS nd, 0 AS nc FROM c
      UNION ALL SELECT account_name, CAST(date_trunc('month', new) AS DATE), 0, 0, debit, credit FROM c)
GROUP BY account_name, month
