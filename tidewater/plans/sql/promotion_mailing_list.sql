-- Clients that each running promotion applies to and may be sent to.
WITH cur AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), clients AS (
  SELECT p.id, NOT EXISTS (SELECT 1 FROM cur WHERE cur.client_id = p.id AND cur.start_datetime < TIMESTAMP '2026-06-01 12:00:00') AS new_client,
    coalesce(email_promo_subscribed AND trim(email) <> '', false) AS by_email,
    coalesce(sms_promo_subscribed AND length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10, false) AS by_sms
  FROM patrons p WHERE NOT coalesce(is_deleted, false)
)
SELECT m.id AS promotion_id, c.id AS client_id, c.new_client, c.by_email, c.by_sms
FROM promotions m, clients c
WHERE m.is_active AND m.is_visible AND (c.by_email OR c.by_sms) AND (c.new_client OR m.client_type IS DISTINCT FROM 'new')
