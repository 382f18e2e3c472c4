-- Each valid delivered report row once.
SELECT DISTINCT * FROM ad_daily
WHERE day IS NOT NULL AND campaign IS NOT NULL AND ad_group IS NOT NULL
  AND trim(campaign) <> '' AND trim(ad_group) <> ''
