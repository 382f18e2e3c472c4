-- Promo code flags at 2026-06-01 12:00.
SELECT id,
  coalesce(start_date <= TIMESTAMP '2026-06-01 12:00:00' AND TIMESTAMP '2026-06-01 12:00:00' <= expired_date, false) AS is_active,
  coalesce(TIMESTAMP '2026-06-01 12:00:00' > expired_date, false) AS is_expired,
  coalesce(can_be_used_count = -1, false) AS is_unlimited,
  coalesce(can_be_used, false)
    AND coalesce(start_date <= TIMESTAMP '2026-06-01 12:00:00' AND TIMESTAMP '2026-06-01 12:00:00' <= expired_date, false)
    AND NOT coalesce(is_used, false)
    AND (coalesce(can_be_used_count = -1, false) OR coalesce(can_be_used_count > 0, false)) AS is_applicable,
  CASE WHEN NOT coalesce(can_be_used_count = -1, false) THEN can_be_used_count END AS remaining,
  coalesce(regexp_full_match(code, '[A-Za-z0-9]{6,20}'), false) AS valid_code
FROM promo_codes
