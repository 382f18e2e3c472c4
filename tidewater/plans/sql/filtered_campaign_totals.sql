-- Campaign totals under two-valued predicates.
SELECT campaign, count(*) AS rows, CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost
FROM ad_daily
WHERE NOT coalesce(device = 'Tablet', false)
  AND campaign ILIKE '%massage%'
  AND (country IN ('US', 'CA') OR country IS NULL)
  AND cost >= 1 AND cost <= 50
GROUP BY campaign
