-- Promo codes after their uses: counts lowered to a floor of 0, used up at 0.
WITH u AS (
  SELECT promo_code_id, count(*) AS uses
  FROM (SELECT DISTINCT id, promo_code_id FROM bookings WHERE promo_code_id IS NOT NULL) GROUP BY promo_code_id
), j AS (
  SELECT c.*, coalesce(u.uses, 0) AS k,
         coalesce(c.is_used, false) OR c.can_be_used_count = -1 AS frozen
  FROM promo_codes c LEFT JOIN u ON u.promo_code_id = c.id
), r AS (
  SELECT *, CASE WHEN frozen THEN can_be_used_count ELSE greatest(can_be_used_count - k, 0) END AS cnt FROM j
)
SELECT id, CAST(k AS BIGINT) AS uses, cnt AS can_be_used_count,
       CASE WHEN k > 0 AND cnt = 0 THEN true ELSE is_used END AS is_used,
       CASE WHEN k > 0 AND cnt = 0 THEN false ELSE can_be_used END AS can_be_used
FROM r
