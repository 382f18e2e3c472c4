-- Duration as HH:MM, booking date and time range.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id,
       CASE WHEN duration IS NOT NULL THEN lpad(CAST(duration // 60 AS VARCHAR), 2, '0') || ':' ||
            lpad(CAST(duration % 60 AS VARCHAR), 2, '0') END AS duration_text,
       CAST(start_datetime AS DATE) AS booking_date,
       strftime(start_datetime, '%H:%M') || ' - ' || strftime(end_datetime, '%H:%M') AS time_range
FROM cur
