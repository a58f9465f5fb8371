-- Marketplace refund totals per order outside packs; repeated item rows multiply the sums.
SELECT p.order_id,
       CAST(SUM(p.refunded_amt) AS DECIMAL(28,2)) AS refunded,
       CAST(SUM(p.paid_amt) AS DECIMAL(28,2)) AS paid,
       CAST(SUM(p.shipping_amt) AS DECIMAL(28,2)) AS shipping,
       MAX(p.payment_date_last_modified) AS last_refund
FROM payments p JOIN order_items i ON p.order_id = i.order_id
WHERE p.refunded_amt > 0 AND i.pack_id = 'None' AND CAST(p.payment_date_last_modified AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-12-31'
GROUP BY p.order_id
