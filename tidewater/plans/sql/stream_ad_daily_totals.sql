-- Daily totals per account and campaign over all report rows.
SELECT account_id, campaign, day, count(*) AS rows,
       CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost
FROM ad_daily GROUP BY account_id, campaign, day
