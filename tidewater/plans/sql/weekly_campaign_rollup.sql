-- Weekly (Monday-start) totals per account and campaign.
SELECT account_id, campaign, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS rows,
       CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost,
       CAST(coalesce(sum(conversions), 0) AS DOUBLE) AS conversions,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
FROM ad_daily GROUP BY ALL
