-- Whether each promoted booking starts in one of its promotion's windows.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT b.id AS booking_id, p.id AS promotion_id, (len(coalesce(p.booking_restrictions, [])) = 0 OR len(list_filter(p.booking_restrictions, lambda r:
           r.start_date <= strftime(b.start_datetime, '%Y-%m-%d') AND strftime(b.start_datetime, '%Y-%m-%d') <= r.end_date
           AND r.start_time <= strftime(b.start_datetime, '%H:%M:%S') AND strftime(b.start_datetime, '%H:%M:%S') <= r.end_time)) > 0) AS time_ok
FROM cur b JOIN promo_codes c ON c.id = b.promo_code_id JOIN promotions p ON p.id = c.promotion_id
