-- Expiry of each gift card code from its start and the validity period.
WITH j AS (SELECT c.id AS code_id, c.promotion_id, c.start_date AS s, p.promotion_type, p.duration_type AS u, p.duration AS n
           FROM promo_codes c JOIN promotions p ON p.id = c.promotion_id)
SELECT code_id, promotion_id,
  CASE WHEN promotion_type = 'gift_card' AND u IS NOT NULL AND n > 0 AND s IS NOT NULL THEN
    CASE u WHEN 'day' THEN s + to_days(CAST(n AS INTEGER))
           WHEN 'week' THEN s + to_days(CAST(n * 7 AS INTEGER))
           WHEN 'month' THEN CAST(date_trunc('month', s) + to_months(CAST(n AS INTEGER)) AS TIMESTAMP)
                              + to_days(CAST(day(s) - 1 AS INTEGER)) + (s - date_trunc('day', s))
           WHEN 'year' THEN CAST(date_trunc('month', s) + to_months(CAST(n * 12 AS INTEGER)) AS TIMESTAMP)
                              + to_days(CAST(day(s) - 1 AS INTEGER)) + (s - date_trunc('day', s)) END END AS expires_at
FROM j
