-- Figures of all ads that carry a headline.
WITH kept AS (
  SELECT * FROM ad_daily WHERE campaign <> '' AND ad_group <> '' QUALIFY row_number() OVER (PARTITION BY row_id) = 1
), carried AS (
  SELECT DISTINCT row_id, account_id, trim(h) AS headline, impressions, clicks, conversions,
    concat_ws(' > ', campaign, ad_group, coalesce(ad_type, ''), coalesce(headlines[1], ''), coalesce(descriptions[1], '')) AS ad_id
  FROM (SELECT *, unnest(headlines) AS h FROM kept)
)
SELECT account_id, headline, count(DISTINCT ad_id) AS ads, coalesce(sum(impressions), 0) AS impressions, coalesce(sum(clicks), 0) AS clicks,
  coalesce(sum(conversions), 0) AS conversions,
  CASE WHEN coalesce(sum(impressions), 0) = 0 THEN 0 ELSE coalesce(sum(clicks), 0) / sum(impressions) END AS ctr
FROM carried WHERE headline NOT IN ('', '--') GROUP BY account_id, headline
