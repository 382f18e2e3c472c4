-- Page 3 of 10 current bookings ordered by id.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
n AS (SELECT id, row_number() OVER (ORDER BY id) AS position FROM cur),
t AS (SELECT count(*) AS total FROM cur)
SELECT id, position, total, CAST(greatest(ceil(total / 10), 1) AS BIGINT) AS pages
FROM n, t WHERE position BETWEEN 21 AND 30
