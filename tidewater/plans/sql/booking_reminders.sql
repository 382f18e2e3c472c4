-- Bookings of the next 24 hours with the contact details of their clients.
WITH cur AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
SELECT c.id AS booking_id, c.start_datetime, c.client_id, p.name AS client_name, p.email, p.phone, c.service.name AS service_name, c.provider_name
FROM cur c LEFT JOIN patrons p ON p.id = c.client_id
WHERE c.start_datetime > TIMESTAMP '2026-06-01 12:00:00' AND c.start_datetime < TIMESTAMP '2026-06-02 12:00:00'
  AND lower(trim(c.status)) NOT IN ('canceled', 'cancelled')
