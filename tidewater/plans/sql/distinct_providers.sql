-- Distinct non-empty provider names of current bookings.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT provider_name, count(*) AS bookings FROM cur WHERE provider_name <> '' GROUP BY provider_name
