-- Current bookings with their invoice.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT c.id AS booking_id, c.invoice_id, i.amount, i.rest_amount, i.status AS invoice_status,
       i.payment_received, i.due_datetime, i.payment_datetime
FROM cur c LEFT JOIN invoices i ON i.id = c.invoice_id
