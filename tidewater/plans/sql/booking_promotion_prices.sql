-- Service price of each promoted booking after its promotion.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
firsts AS (SELECT client_id, min(start_datetime) AS first_start FROM cur GROUP BY client_id),
j AS (
  SELECT b.id AS booking_id, p.id AS promotion_id, CAST(coalesce(b.service.price, 0) AS DECIMAL(18,2)) AS price,
         coalesce(p.affect_services, false)
           AND (len(coalesce(p.service_restrictions, [])) = 0 OR list_contains(p.service_restrictions, b.service_id))
           AND (NOT coalesce(p.client_type = 'new', false) OR coalesce(b.start_datetime <= f.first_start, false))
           AND (len(coalesce(p.booking_restrictions, [])) = 0 OR len(list_filter(p.booking_restrictions, lambda r:
           r.start_date <= strftime(b.start_datetime, '%Y-%m-%d') AND strftime(b.start_datetime, '%Y-%m-%d') <= r.end_date
           AND r.start_time <= strftime(b.start_datetime, '%H:%M:%S') AND strftime(b.start_datetime, '%H:%M:%S') <= r.end_time)) > 0) AS applies,
         p.promotion_type, p.discount_type, coalesce(p.discount, 0) AS discount
  FROM cur b JOIN promo_codes c ON c.id = b.promo_code_id JOIN promotions p ON p.id = c.promotion_id
  LEFT JOIN firsts f ON f.client_id = b.client_id)
SELECT booking_id, promotion_id, price, applies,
       CAST(round(CASE WHEN applies AND promotion_type = 'discount' THEN
         CASE discount_type WHEN 'fixed_amount' THEN greatest(price - discount, 0)
                            WHEN 'percentage' THEN price * (1 - discount / 100) ELSE price END
         ELSE price END, 2) AS DECIMAL(18,2)) AS final_price
FROM j
