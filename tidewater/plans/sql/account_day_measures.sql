-- Per account and day: rows, sums (0 when empty), count, mean, min, max of cost,
-- and distinct devices with NULL counted as one more value.
SELECT account_id, day, count(*) AS rows,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks_sum,
       CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost_sum,
       count(cost) AS cost_count, avg(cost) AS cost_avg, min(cost) AS cost_min, max(cost) AS cost_max,
       count(DISTINCT device) + max(CASE WHEN device IS NULL THEN 1 ELSE 0 END) AS device_nunique
FROM ad_daily GROUP BY account_id, day
