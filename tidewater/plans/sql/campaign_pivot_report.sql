-- Monthly campaign-by-device report: kept cells (CTR >= 0.15, clicks >= 100),
-- top 10 campaigns per month by the first device's CTR then clicks, plus a total row per month.
WITH base AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, campaign, device,
         clicks, impressions, cost, revenue
  FROM ad_daily
  WHERE country IN ('US', 'CA') AND impressions > 0 AND device <> 'Tablet'
), cells AS (
  SELECT month, campaign, device,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
         coalesce(CAST(coalesce(sum(clicks), 0) AS DOUBLE) / nullif(coalesce(sum(impressions), 0), 0), 0) AS ctr,
         coalesce(CAST(coalesce(sum(cost), 0) AS DOUBLE) / nullif(coalesce(sum(clicks), 0), 0), 0) AS cpc,
         CAST(coalesce(sum(revenue - cost), 0) AS DOUBLE) AS single_profit
  FROM base GROUP BY month, campaign, device
), kept AS (
  SELECT * FROM cells WHERE ctr >= 0.15 AND clicks >= 100 AND device IN ('Desktop', 'Mobile', 'Other')
), pv AS (
  SELECT month, campaign,
    max(clicks) FILTER (WHERE device = 'Desktop') AS clicks_desktop,
    max(clicks) FILTER (WHERE device = 'Mobile') AS clicks_mobile,
    max(clicks) FILTER (WHERE device = 'Other') AS clicks_other,
    max(impressions) FILTER (WHERE device = 'Desktop') AS impressions_desktop,
    max(impressions) FILTER (WHERE device = 'Mobile') AS impressions_mobile,
    max(impressions) FILTER (WHERE device = 'Other') AS impressions_other,
    max(ctr) FILTER (WHERE device = 'Desktop') AS ctr_desktop,
    max(ctr) FILTER (WHERE device = 'Mobile') AS ctr_mobile,
    max(ctr) FILTER (WHERE device = 'Other') AS ctr_other,
    max(cpc) FILTER (WHERE device = 'Desktop') AS cpc_desktop,
    max(cpc) FILTER (WHERE device = 'Mobile') AS cpc_mobile,
    max(cpc) FILTER (WHERE device = 'Other') AS cpc_other,
    max(single_profit) FILTER (WHERE device = 'Desktop') AS single_profit_desktop,
    max(single_profit) FILTER (WHERE device = 'Mobile') AS single_profit_mobile,
    max(single_profit) FILTER (WHERE device = 'Other') AS single_profit_other
  FROM kept GROUP BY month, campaign
), first_device AS (
  SELECT min(device) AS d FROM kept
), ranked AS (
  SELECT pv.*, CAST(row_number() OVER (
      PARTITION BY month
      ORDER BY (CASE (SELECT d FROM first_device) WHEN 'Desktop' THEN ctr_desktop
                WHEN 'Mobile' THEN ctr_mobile ELSE ctr_other END) DESC NULLS LAST,
               (CASE (SELECT d FROM first_device) WHEN 'Desktop' THEN clicks_desktop
                WHEN 'Mobile' THEN clicks_mobile ELSE clicks_other END) DESC NULLS LAST,
               campaign ASC) AS INTEGER) AS position
  FROM pv
)
SELECT month, campaign, false AS is_total, position,
       clicks_desktop, clicks_mobile, clicks_other,
       impressions_desktop, impressions_mobile, impressions_other,
       ctr_desktop, ctr_mobile, ctr_other, cpc_desktop, cpc_mobile, cpc_other,
       single_profit_desktop, single_profit_mobile, single_profit_other
FROM ranked WHERE position <= 10
UNION ALL
SELECT month, NULL, true, NULL,
       CAST(coalesce(sum(clicks_desktop), 0) AS BIGINT), CAST(coalesce(sum(clicks_mobile), 0) AS BIGINT),
       CAST(coalesce(sum(clicks_other), 0) AS BIGINT),
       CAST(coalesce(sum(impressions_desktop), 0) AS BIGINT), CAST(coalesce(sum(impressions_mobile), 0) AS BIGINT),
       CAST(coalesce(sum(impressions_other), 0) AS BIGINT),
       coalesce(sum(ctr_desktop), 0), coalesce(sum(ctr_mobile), 0), coalesce(sum(ctr_other), 0),
       coalesce(sum(cpc_desktop), 0), coalesce(sum(cpc_mobile), 0), coalesce(sum(cpc_other), 0),
       coalesce(sum(single_profit_desktop), 0), coalesce(sum(single_profit_mobile), 0),
       coalesce(sum(single_profit_other), 0)
FROM pv GROUP BY month
