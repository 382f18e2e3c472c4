-- Uses, remaining uses and whether any remain, per promotion.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
u AS (SELECT c.promotion_id, count(*) AS uses FROM cur b JOIN promo_codes c ON c.id = b.promo_code_id GROUP BY c.promotion_id)
SELECT p.id AS promotion_id, coalesce(u.uses, 0) AS uses,
       CASE WHEN NOT coalesce(p.is_unlimited, false) THEN greatest(p.allow_usage_count - coalesce(u.uses, 0), 0) END AS remaining,
       coalesce(p.is_unlimited, false) OR coalesce(coalesce(u.uses, 0) < p.allow_usage_count, false) AS has_remaining
FROM promotions p LEFT JOIN u ON u.promotion_id = p.id
