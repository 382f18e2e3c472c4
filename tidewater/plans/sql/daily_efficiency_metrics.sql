-- CTR, CPA and CPC per campaign day; NULL on a zero divisor.
WITH clean AS (
  SELECT account_id, campaign, CAST(TRY_CAST(trim(day) AS DATE) AS DATE) AS day,
         CAST(trunc(coalesce(CASE WHEN regexp_full_match(replace(impressions, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(replace(impressions, ',', '')) AS DOUBLE) END, 0)) AS BIGINT) AS impressions,
         CAST(trunc(coalesce(CASE WHEN regexp_full_match(replace(clicks, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(replace(clicks, ',', '')) AS DOUBLE) END, 0)) AS BIGINT) AS clicks,
         CAST(coalesce(CASE WHEN regexp_full_match(replace(cost, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(replace(cost, ',', '')) AS DOUBLE) END, 0) AS DOUBLE) AS cost,
         CAST(coalesce(CASE WHEN regexp_full_match(replace(conversions, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(replace(conversions, ',', '')) AS DOUBLE) END, 0) AS DOUBLE) AS conversions
  FROM perf_rows
  WHERE regexp_full_match(trim(day), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(trim(day) AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, campaign, TRY_CAST(trim(day) AS DATE)
          ORDER BY coalesce(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') DESC,
                   line_no DESC, file_name DESC) = 1
)
SELECT account_id, campaign, day, CAST(clicks AS DOUBLE) / nullif(impressions, 0) AS ctr,
       cost / nullif(conversions, 0) AS cpa, cost / nullif(clicks, 0) AS cpc
FROM clean
