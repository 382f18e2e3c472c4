-- Per ad: mean and latest quality score and relevance.
WITH v AS (
  SELECT *, concat_ws(' > ', coalesce(campaign, ''), coalesce(ad_group, ''), coalesce(ad_type, ''),
                      coalesce(headlines[1], ''), coalesce(descriptions[1], '')) AS ad_id,
         TRY_CAST(nullif(regexp_extract(quality_score, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1), '') AS DOUBLE) AS qs,
         CAST(CASE ad_relevance WHEN 'Below average' THEN 1 WHEN 'Average' THEN 2
              WHEN 'Above average' THEN 3 END AS DOUBLE) AS rel
  FROM ad_daily WHERE campaign <> '' AND ad_group <> '' AND day IS NOT NULL
), latest AS (
  SELECT ad_id, qs, rel FROM v QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY day DESC, row_id) = 1
)
SELECT a.ad_id, coalesce(avg(a.qs), 0) AS avg_qs, coalesce(avg(a.rel), 0) AS avg_relevance,
       coalesce(any_value(l.qs), 0) AS latest_qs, coalesce(any_value(l.rel), 0) AS latest_relevance
FROM v a JOIN latest l USING (ad_id) GROUP BY a.ad_id
