-- Paid and refunded sums per order, status detail and pay status.
SELECT order_id, status_detail, pay_status,
       CAST(SUM(paid_amt) AS DECIMAL(28,2)) AS paid, CAST(SUM(refunded_amt) AS DECIMAL(28,2)) AS refunded
FROM payments GROUP BY order_id, status_detail, pay_status
