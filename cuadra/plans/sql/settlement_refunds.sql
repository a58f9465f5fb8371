-- Refund and latest refund date per order from settlement rows with a readable d/m/yyyy date.
WITH s AS (
  SELECT order_id, -(total - tarifas_de_amazon) AS refund,
         CASE WHEN regexp_full_match(fecha, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(fecha, '%d/%m/%Y') END AS ts
  FROM settlements)
SELECT order_id, CAST(SUM(refund) AS DECIMAL(28,2)) AS refunded, MAX(CAST(ts AS DATE)) AS refund_date
FROM s
WHERE refund > 0 AND CAST(ts AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-12-31'
GROUP BY order_id
