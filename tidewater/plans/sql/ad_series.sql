-- Score and relevance of every valid report row, numbered per ad by day; copies of a row count once.
WITH v AS (
  SELECT row_id, day, concat_ws(' > ', coalesce(campaign, ''), coalesce(ad_group, ''), coalesce(ad_type, ''),
                                coalesce(headlines[1], ''), coalesce(descriptions[1], '')) AS ad_id,
         TRY_CAST(nullif(regexp_extract(quality_score, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1), '') AS DOUBLE) AS qs,
         CAST(CASE ad_relevance WHEN 'Below average' THEN 1 WHEN 'Average' THEN 2
              WHEN 'Above average' THEN 3 END AS INTEGER) AS relevance
  FROM ad_daily WHERE campaign <> '' AND ad_group <> '' AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id) = 1
)
SELECT row_id, ad_id, row_number() OVER (PARTITION BY ad_id ORDER BY day, row_id) AS position, day, nullif(qs, 0) AS qs, relevance
FROM v
