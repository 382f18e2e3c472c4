-- Brand campaign ads aligned on the union of their dates.
WITH v AS (
  SELECT *, concat_ws(' > ', coalesce(campaign, ''), coalesce(ad_group, ''), coalesce(ad_type, ''),
                      coalesce(headlines[1], ''), coalesce(descriptions[1], '')) AS ad_id
  FROM ad_daily WHERE campaign <> '' AND ad_group <> '' AND day IS NOT NULL
    AND campaign = 'Brand | Core Search' AND account_id = 1
), last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY ad_id, day ORDER BY row_id DESC) = 1),
grid AS (SELECT a.ad_id, d.day FROM (SELECT DISTINCT ad_id FROM v) a CROSS JOIN (SELECT DISTINCT day FROM v) d)
SELECT g.ad_id, g.day,
       nullif(TRY_CAST(nullif(regexp_extract(l.quality_score, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1), '') AS DOUBLE), 0) AS qs,
       CAST(CASE l.ad_relevance WHEN 'Below average' THEN 1 WHEN 'Average' THEN 2
            WHEN 'Above average' THEN 3 END AS INTEGER) AS relevance
FROM grid g LEFT JOIN last l ON l.ad_id = g.ad_id AND l.day = g.day
