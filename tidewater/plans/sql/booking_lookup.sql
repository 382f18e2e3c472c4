-- References (current codes and ids) resolved to a booking id.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
refs AS (SELECT code AS reference FROM cur UNION SELECT CAST(id AS VARCHAR) FROM cur)
SELECT r.reference,
       CASE WHEN regexp_full_match(r.reference, '[0-9]+')
            THEN (SELECT min(id) FROM cur WHERE id = TRY_CAST(r.reference AS BIGINT))
            ELSE (SELECT min(id) FROM cur WHERE code = r.reference) END AS booking_id
FROM refs r WHERE r.reference IS NOT NULL
