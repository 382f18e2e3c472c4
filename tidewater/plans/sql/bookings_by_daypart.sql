-- Current bookings by part of day of their raw start.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
t AS (SELECT id, start_ts_ms, coalesce(nullif(date_start, ''), nullif(start_time, '')) AS s FROM cur),
h AS (SELECT id, start_ts_ms,
        CASE WHEN regexp_matches(s, '[ T]') THEN regexp_extract(s, '^[^ T]*[ T](.*)$', 1) ELSE s END AS tp FROM t),
hh AS (SELECT id, coalesce(
        CASE WHEN regexp_full_match(split_part(tp, ':', 1), '\s*[0-9]+\s*') THEN TRY_CAST(trim(split_part(tp, ':', 1)) AS INTEGER) END,
        CAST(floor(((start_ts_ms % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER)) AS hour FROM h)
SELECT CASE WHEN hour < 12 THEN 'morning' WHEN hour < 18 THEN 'afternoon' ELSE 'evening' END AS daypart,
       count(*) AS bookings
FROM hh WHERE hour IS NOT NULL GROUP BY 1
