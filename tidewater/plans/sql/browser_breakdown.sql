-- Current bookings by mobile flag and leftmost browser token.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
b AS (SELECT coalesce(regexp_matches(user_agent, '(?i)(Mobi|Android|iPhone)'), false) AS is_mobile,
             regexp_extract(user_agent, '(Chrome|Firefox|Safari|Edge)/(\d+)', 1) AS name,
             regexp_extract(user_agent, '(Chrome|Firefox|Safari|Edge)/(\d+)', 2) AS ver FROM cur)
SELECT is_mobile, CASE WHEN coalesce(name, '') <> '' THEN name ELSE 'Unknown' END AS browser,
       CASE WHEN coalesce(name, '') <> '' THEN CAST(ver AS INTEGER) ELSE 0 END AS version, count(*) AS bookings
FROM b GROUP BY ALL
