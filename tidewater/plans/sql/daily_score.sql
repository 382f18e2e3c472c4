-- Daily score from min-max scaled interest, efficiency and output factors.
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
), a AS (
  SELECT *, coalesce(CAST(clicks AS DOUBLE) / nullif(impressions, 0), 0) AS ctr_,
         coalesce(cost / nullif(clicks, 0), 0) AS cpc_,
         avg(conversions) OVER (PARTITION BY account_id, campaign ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS conv_s
  FROM clean
), b AS (SELECT *, coalesce(conv_s / nullif(clicks, 0), 0) AS conv_rate_s FROM a),
f AS (
  SELECT *, 0.6 * coalesce((ctr_ - min(ctr_) OVER p) / nullif(max(ctr_) OVER p - min(ctr_) OVER p, 0), 0) + 0.4 * coalesce((CAST(impressions AS DOUBLE) - min(CAST(impressions AS DOUBLE)) OVER p) / nullif(max(CAST(impressions AS DOUBLE)) OVER p - min(CAST(impressions AS DOUBLE)) OVER p, 0), 0) AS interest,
         0.5 * (1 - coalesce((cpc_ - min(cpc_) OVER p) / nullif(max(cpc_) OVER p - min(cpc_) OVER p, 0), 0)) + 0.5 * coalesce((conv_rate_s - min(conv_rate_s) OVER p) / nullif(max(conv_rate_s) OVER p - min(conv_rate_s) OVER p, 0), 0) AS efficiency,
         coalesce((conv_s - min(conv_s) OVER p) / nullif(max(conv_s) OVER p - min(conv_s) OVER p, 0), 0) AS output_factor
  FROM b WINDOW p AS (PARTITION BY account_id, campaign)
), scored AS (SELECT *, 0.25 * interest + 0.35 * efficiency + 0.40 * output_factor AS daily_score FROM f)
SELECT account_id, campaign, day, conv_s, conv_rate_s, interest, efficiency, output_factor, daily_score FROM scored
