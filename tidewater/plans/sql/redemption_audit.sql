-- Every use of a promotion code with the rules that it breaks.
WITH cur AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY id) AS use_time FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), used AS (
  SELECT cur.*, row_number() OVER (PARTITION BY promo_code_id ORDER BY use_time, id) - 1 AS earlier,
    min(start_datetime) OVER (PARTITION BY client_id) AS first_start, strftime(start_datetime, '%Y-%m-%d') AS d, strftime(start_datetime, '%H:%M:%S') AS t
  FROM cur
), j AS (
  SELECT u.*, c.id AS code, c.client_id AS owner, c.start_date, c.expired_date, c.can_be_used_count, m.id AS promo, m.client_type, m.affect_services,
    m.service_restrictions, m.booking_restrictions
  FROM used u LEFT JOIN promo_codes c ON c.id = u.promo_code_id LEFT JOIN promotions m ON m.id = c.promotion_id
  WHERE u.promo_code_id IS NOT NULL
)
SELECT id AS booking_id, promo_code_id, use_time, CASE WHEN promo IS NULL THEN ['unknown code'] ELSE list_filter([
    CASE WHEN owner <> client_id THEN 'other client' END,
    CASE WHEN (start_date <= use_time AND use_time <= expired_date) IS NOT TRUE THEN 'out of date' END,
    CASE WHEN can_be_used_count <> -1 AND earlier >= can_be_used_count THEN 'used up' END,
    CASE WHEN client_type = 'new' AND first_start < start_datetime THEN 'not new' END,
    CASE WHEN affect_services IS NOT TRUE OR (len(service_restrictions) > 0 AND NOT list_contains(service_restrictions, service_id)) THEN 'wrong service' END,
    CASE WHEN len(booking_restrictions) > 0 AND len(list_filter(booking_restrictions,
      lambda r: r.start_date <= d AND d <= r.end_date AND r.start_time <= t AND t <= r.end_time)) = 0 THEN 'wrong time' END
  ], lambda x: x IS NOT NULL) END AS problems
FROM j
