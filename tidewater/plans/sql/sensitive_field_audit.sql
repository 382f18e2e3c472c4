-- Sensitive intake fields of current bookings.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
f AS (SELECT c.id AS booking_id, CAST(x.i AS INTEGER) AS idx, x.f.field AS field, x.f.value AS value
      FROM cur c, unnest(list_transform(c.additional_fields, lambda f, i: {'f': f, 'i': i})) t(x))
SELECT booking_id, idx, field,
  CASE WHEN regexp_matches(field, '(?i)(token|auth|access|secret|key|password|credential|session)') THEN 'key'
       WHEN regexp_matches(value, '(?i)^eyJ[a-z0-9]+\.[a-z0-9]+\.[a-z0-9_-]+\z') THEN 'jwt'
       WHEN regexp_matches(value, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'uuid'
       WHEN regexp_matches(value, '^[0-9]{64}\z') THEN 'digits64' END AS rule
FROM f WHERE field IS NOT NULL AND field <> '' AND value IS NOT NULL AND rule IS NOT NULL
