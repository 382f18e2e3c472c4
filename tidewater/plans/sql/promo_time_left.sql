-- Time left before each code expires.
WITH t AS (SELECT id, CAST(floor((epoch_us(expired_date) - epoch_us(TIMESTAMP '2026-06-01 12:00:00')) / 1000) AS BIGINT) AS ms
           FROM promo_codes WHERE expired_date IS NOT NULL)
SELECT id, ms AS ms_left,
  CASE WHEN ms <= 0 THEN 'Expired'
       WHEN ms // 86400000 > 0 THEN CAST(ms // 86400000 AS VARCHAR) || CASE WHEN ms // 86400000 = 1 THEN ' day left' ELSE ' days left' END
       WHEN ms // 3600000 > 0 THEN CAST(ms // 3600000 AS VARCHAR) || CASE WHEN ms // 3600000 = 1 THEN ' hour left' ELSE ' hours left' END
       WHEN ms // 60000 > 0 THEN CAST(ms // 60000 AS VARCHAR) || CASE WHEN ms // 60000 = 1 THEN ' minute left' ELSE ' minutes left' END
       ELSE 'Less than a minute left' END AS label
FROM t
