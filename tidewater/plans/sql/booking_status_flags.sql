-- Flags and report status of each current booking at 2026-06-01 12:00.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
f AS (
  SELECT id, status, ticket_is_used,
    coalesce(start_datetime <= TIMESTAMP '2026-06-01 12:00:00' AND TIMESTAMP '2026-06-01 12:00:00' <= end_datetime, false) AS is_active,
    coalesce(TIMESTAMP '2026-06-01 12:00:00' > end_datetime, false) AS is_past,
    coalesce(TIMESTAMP '2026-06-01 12:00:00' < start_datetime, false) AS is_upcoming,
    invoice_id IS NOT NULL AND NOT coalesce(invoice_status IN ('paid', 'cancelled'), false) AS requires_payment,
    coalesce(invoice_payment_received, false) OR coalesce(invoice_status = 'paid', false) AS payment_received,
    coalesce(is_confirmed, false) AND coalesce(status = 'confirmed', false) AS confirmed,
    testing_status IS NOT NULL AS needs_testing,
    coalesce(can_be_edited, false) AND NOT coalesce(ticket_is_used, false) AND coalesce(status = 'confirmed', false)
      AND coalesce(TIMESTAMP '2026-06-01 12:00:00' < start_datetime, false) AS modifiable,
    coalesce(can_be_canceled, false) AND NOT coalesce(ticket_is_used, false) AND coalesce(status = 'confirmed', false)
      AND coalesce(TIMESTAMP '2026-06-01 12:00:00' < start_datetime, false) AS cancellable
  FROM cur)
SELECT id, is_active, is_past, is_upcoming, requires_payment, payment_received, confirmed, needs_testing,
       modifiable, cancellable,
       CASE WHEN status IN ('cancelled', 'canceled') THEN 'Cancelled'
            WHEN payment_received THEN 'Paid'
            WHEN requires_payment THEN 'Payment Pending'
            WHEN coalesce(ticket_is_used, false) OR is_past THEN 'Completed'
            ELSE upper(substr(status, 1, 1)) || substr(status, 2) END AS report_status
FROM f
