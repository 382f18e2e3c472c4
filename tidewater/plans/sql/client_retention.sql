WITH cur AS (SELECT id, max_by({'c': client_id, 's': status, 't': start_datetime}, fetched_at) AS b FROM bookings GROUP BY id),
kept AS (SELECT b.c AS client, date_trunc('month', b.t)::DATE AS m FROM cur
         WHERE lower(trim(b.s)) NOT IN ('canceled', 'cancelled') AND b.c IS NOT NULL AND b.t IS NOT NULL),
firsts AS (SELECT client, min(m) AS cohort FROM kept GROUP BY client),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, m)::INT, count(DISTINCT client), any_value(n), count(DISTINCT client) / any_value(n)
FROM kept JOIN firsts USING (client) JOIN sizes USING (cohort) GROUP BY 1, 2
