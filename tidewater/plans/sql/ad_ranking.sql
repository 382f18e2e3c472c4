-- Ads ranked by average quality score, best first, ties by ad id.
WITH v AS (
  SELECT concat_ws(' > ', coalesce(campaign, ''), coalesce(ad_group, ''), coalesce(ad_type, ''),
                   coalesce(headlines[1], ''), coalesce(descriptions[1], '')) AS ad_id,
         TRY_CAST(nullif(regexp_extract(quality_score, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1), '') AS DOUBLE) AS qs
  FROM ad_daily WHERE campaign <> '' AND ad_group <> '' AND day IS NOT NULL
), s AS (SELECT ad_id, coalesce(avg(qs), 0) AS avg_qs FROM v GROUP BY ad_id)
SELECT ad_id, CAST(row_number() OVER (ORDER BY avg_qs DESC, ad_id) AS INTEGER) AS position, avg_qs FROM s
