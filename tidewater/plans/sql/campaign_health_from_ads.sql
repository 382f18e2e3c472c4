-- Campaign health scores from the ad report's daily sums.
WITH clean AS (
  SELECT account_id, campaign, day,
         CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost, CAST(coalesce(sum(conversions), 0) AS DOUBLE) AS conversions
  FROM ad_daily GROUP BY account_id, campaign, day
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
), scored AS (SELECT *, 0.25 * interest + 0.35 * efficiency + 0.40 * output_factor AS daily_score FROM f),
v AS (
  SELECT *, CASE WHEN month(day) = 8 THEN greatest(50.0, 200.0 - 5.0 * (day(day) - 1)) ELSE 200.0 END AS plan,
         median(daily_score) OVER w AS rolling_median, mad(daily_score) OVER w AS rolling_mad
  FROM scored WINDOW w AS (PARTITION BY account_id, campaign ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), h AS (
  SELECT *, coalesce(abs(cost - plan) / nullif(plan, 0), 0) AS spend_vol,
         coalesce(abs(daily_score - rolling_median) / nullif(rolling_mad / 0.6745, 0), 0) AS perf_vol
  FROM v
), health AS (SELECT *, 0.5 * spend_vol + 0.5 * perf_vol AS account_vol FROM h)
SELECT account_id, campaign, day, cost, daily_score, spend_vol, perf_vol, account_vol FROM health
