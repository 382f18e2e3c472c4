-- Confirmed or pending bookings of provider 3 with firm pressure from March to May 2026.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, status, start_datetime FROM cur
WHERE status IN ('confirmed', 'pending') AND provider_id = 3
  AND len(list_filter(additional_fields, lambda x: x.field = 'pressure' AND x.value = 'firm')) > 0
  AND CAST(start_datetime AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
