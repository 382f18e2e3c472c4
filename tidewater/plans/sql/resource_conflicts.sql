-- Periods in which at least two bookings hold a resource.
WITH cur AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), held AS (
  SELECT DISTINCT id, unnest(list_transform(resources, lambda x: x.id)) AS resource_id, start_datetime AS s, end_datetime AS e
  FROM cur WHERE end_datetime > start_datetime AND lower(trim(status)) NOT IN ('canceled', 'cancelled')
), instants AS (
  SELECT resource_id, s AS t FROM held WHERE resource_id IS NOT NULL UNION SELECT resource_id, e FROM held WHERE resource_id IS NOT NULL
), slices AS (
  SELECT resource_id, t, lead(t) OVER (PARTITION BY resource_id ORDER BY t) AS u FROM instants
), counted AS (
  SELECT x.resource_id, x.t, x.u, count(*) AS n
  FROM slices x JOIN held h ON h.resource_id = x.resource_id AND h.s <= x.t AND h.e >= x.u
  GROUP BY ALL HAVING count(*) >= 2
), marked AS (
  SELECT *, sum(fresh) OVER (PARTITION BY resource_id ORDER BY t) AS g
  FROM (SELECT *, CASE WHEN t = lag(u) OVER (PARTITION BY resource_id ORDER BY t) THEN 0 ELSE 1 END AS fresh FROM counted)
), periods AS (
  SELECT resource_id, min(t) AS from_time, max(u) AS to_time, max(n) AS max_parallel FROM marked GROUP BY resource_id, g
)
SELECT p.resource_id, p.from_time, p.to_time,
  (SELECT count(*) FROM held h WHERE h.resource_id = p.resource_id AND h.s < p.to_time AND h.e > p.from_time) AS bookings, p.max_parallel
FROM periods p
