-- Confirmation fields per current booking.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
u AS (SELECT c.id, coalesce((SELECT sum(CAST(m[1] AS BIGINT) * CASE lower(m[2]) WHEN 'h' THEN 60 WHEN 'hr' THEN 60
                   WHEN 'm' THEN 1 WHEN 'min' THEN 1 ELSE 0 END)
         FROM unnest(list_transform(regexp_extract_all(coalesce(c.service.duration_text, ''), '(\d+)\s*([A-Za-z]+)'),
              lambda s: regexp_extract(s, '(\d+)\s*([A-Za-z]+)', ['n', 'w']))) t(r),
              LATERAL (SELECT [r.n, r.w] AS m)), 0) AS minutes
      FROM cur c)
SELECT c.id, trim(p.name) AS client_name, u.minutes, CAST(u.minutes AS VARCHAR) || ' Minutes - ' || c.service.name AS service_line,
       strftime(c.start_datetime, '%Y-%m-%d') AS date, strftime(c.start_datetime, '%H:%M') AS time,
       trim(split_part(c.provider_name, '(', 1)) AS provider
FROM cur c JOIN u USING (id) LEFT JOIN patrons p ON p.id = c.client_id
