-- Invoice flags at 2026-06-01 12:00, remaining amount and label.
SELECT id, coalesce(payment_received, false) AND payment_datetime IS NOT NULL AS is_paid,
       NOT (coalesce(payment_received, false) AND payment_datetime IS NOT NULL)
         AND coalesce(due_datetime < TIMESTAMP '2026-06-01 12:00:00', false) AS is_overdue,
       refund_datetime IS NOT NULL AS is_refunded,
       CAST(coalesce(rest_amount, 0) AS DECIMAL(18,2)) AS remaining,
       CASE WHEN amount IS NOT NULL THEN CAST(amount AS VARCHAR) || ' ' || currency END AS amount_label
FROM invoices
