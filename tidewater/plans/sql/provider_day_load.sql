-- Time is busy where a booking reaches beyond every one that started before it.
WITH cur AS (SELECT id, max_by({'p': provider_id, 's': status, 'a': start_datetime, 'e': end_datetime}, fetched_at) AS b
             FROM bookings GROUP BY id),
kept AS (SELECT id, b.p AS p, b.a::DATE AS d, epoch_us(b.a) AS a, epoch_us(b.e) AS e FROM cur
         WHERE lower(trim(b.s)) NOT IN ('canceled', 'cancelled') AND b.p IS NOT NULL AND b.e > b.a),
reach AS (SELECT *, max(e) OVER (PARTITION BY p, d ORDER BY a, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM kept),
parallel AS (SELECT x.p, x.d, x.id, count(*) AS n FROM kept x JOIN kept y ON x.p = y.p AND x.d = y.d AND y.a <= x.a AND x.a < y.e
             GROUP BY ALL)
SELECT p, d, count(*), sum(e - a) / 60000000, sum(greatest(0, e - greatest(a, coalesce(r, a)))) / 60000000, max(n)
FROM reach JOIN parallel USING (p, d, id) GROUP BY p, d
