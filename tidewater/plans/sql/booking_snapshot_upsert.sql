-- Newest version of each booking with its number of distinct fetches.
WITH v AS (SELECT id, count(DISTINCT fetched_at) AS versions FROM bookings GROUP BY id),
cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, code, status, start_datetime, end_datetime, client_id, service_id, invoice_id, fetched_at, versions
FROM cur JOIN v USING (id)
