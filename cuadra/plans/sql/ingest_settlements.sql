-- Valid settlement rows: an order id and a real day/month/year date; refund = -(total - fees).
SELECT order_id, CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) AS fecha_date, tipo, total, tarifas_de_amazon,
       CAST(-(total - tarifas_de_amazon) AS DECIMAL(19,2)) AS refund
FROM settlements
WHERE order_id IS NOT NULL AND order_id <> ''
  AND regexp_full_match(fecha, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(fecha, '%d/%m/%Y') IS NOT NULL
