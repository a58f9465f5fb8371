-- Payment rows that can be summed, with their refund day.
SELECT *, CAST(payment_date_last_modified AS DATE) AS pay_day FROM payments
WHERE order_id IS NOT NULL AND order_id <> '' AND paid_amt IS NOT NULL AND paid_amt >= 0
  AND refunded_amt IS NOT NULL AND refunded_amt >= 0 AND payment_date_last_modified IS NOT NULL
