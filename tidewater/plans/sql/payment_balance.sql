-- Balance due, payment status class and processor name per current booking.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT c.id,
       CAST(CASE WHEN i.amount IS NOT NULL AND i.payed_amount IS NOT NULL THEN i.amount - i.payed_amount
                 ELSE c.service.price END AS DECIMAL(18,2)) AS balance,
       CASE WHEN contains(lower(i.status), 'unpaid') OR contains(lower(i.status), 'due') THEN 'unpaid'
            WHEN contains(lower(i.status), 'partial') THEN 'partial'
            WHEN contains(lower(i.status), 'paid') THEN 'paid'
            WHEN contains(lower(i.status), 'refund') THEN 'refunded'
            WHEN contains(lower(i.status), 'cancel') THEN 'cancelled' ELSE 'unknown' END AS status_class,
       coalesce(upper(substr(replace(i.payment_system, '_', ' '), 1, 1)) || lower(substr(replace(i.payment_system, '_', ' '), 2)), '') AS processor
FROM cur c LEFT JOIN invoices i ON i.id = c.invoice_id
