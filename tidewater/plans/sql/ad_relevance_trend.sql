-- Weekly mean relevance per ad, change from the ad's previous scored week, falling flag.
WITH v AS (
  SELECT concat_ws(' > ', coalesce(campaign, ''), coalesce(ad_group, ''), coalesce(ad_type, ''),
                   coalesce(headlines[1], ''), coalesce(descriptions[1], '')) AS ad_id,
         CAST(date_trunc('week', day) AS DATE) AS week,
         CAST(CASE ad_relevance WHEN 'Below average' THEN 1 WHEN 'Average' THEN 2
              WHEN 'Above average' THEN 3 END AS DOUBLE) AS rel
  FROM ad_daily WHERE campaign <> '' AND ad_group <> '' AND day IS NOT NULL
), w AS (
  SELECT ad_id, week, avg(rel) AS avg_relevance, count(rel) AS scored_rows FROM v GROUP BY ad_id, week
  HAVING avg(rel) IS NOT NULL
)
SELECT *, avg_relevance - lag(avg_relevance) OVER (PARTITION BY ad_id ORDER BY week) AS change,
       coalesce(avg_relevance - lag(avg_relevance) OVER (PARTITION BY ad_id ORDER BY week) < 0, false) AS falling
FROM w
