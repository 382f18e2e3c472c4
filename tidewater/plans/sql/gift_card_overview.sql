-- Gift cards by promotion: validity, cards by state, and the value still open.
WITH cards AS (
  SELECT id, CASE WHEN duration >= 1 AND duration_type IN ('day', 'week', 'month', 'year')
      THEN duration || ' ' || CASE duration_type WHEN 'day' THEN '天' WHEN 'week' THEN '周' WHEN 'month' THEN '月' ELSE '年' END END AS validity,
    CAST(CASE WHEN tax.ratio IS NULL THEN coalesce(price, 0)
      ELSE round(CAST(coalesce(price, 0) AS DECIMAL(24, 2)) * CAST(1 + tax.ratio AS DECIMAL(12, 6)), 2) END AS DECIMAL(18, 2)) AS card_value
  FROM promotions WHERE promotion_type = 'gift_card'
), state AS (
  SELECT promotion_id, CASE WHEN coalesce(is_used, false) THEN 'used'
      WHEN expired_date < TIMESTAMP '2026-06-01 12:00:00' THEN 'expired' ELSE 'open' END AS s
  FROM promo_codes
)
SELECT c.id AS promotion_id, c.validity, c.card_value, count(s) AS issued, count(*) FILTER (s = 'used') AS used,
  count(*) FILTER (s = 'expired') AS expired, count(*) FILTER (s = 'open') AS open, count(*) FILTER (s = 'open') * c.card_value AS open_value
FROM cards c LEFT JOIN state ON state.promotion_id = c.id
GROUP BY c.id, c.validity, c.card_value
