-- Days from a booking's first fetch to its start, per service and start month.
WITH cur AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
f AS (SELECT id, min(fetched_at) AS first_fetch FROM bookings GROUP BY id),
l AS (SELECT c.service_id, CAST(date_trunc('month', c.start_datetime) AS DATE) AS month,
             datediff('day', CAST(f.first_fetch AS DATE), CAST(c.start_datetime AS DATE)) AS lead_days
      FROM cur c JOIN f USING (id))
SELECT service_id, month, count(*) AS bookings, avg(lead_days) AS avg_lead_days, min(lead_days) AS min_lead_days,
       max(lead_days) AS max_lead_days, count(*) FILTER (WHERE lead_days <= 7) AS within_week
FROM l GROUP BY service_id, month
