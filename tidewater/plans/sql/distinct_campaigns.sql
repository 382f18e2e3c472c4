-- Distinct campaigns of valid rows in code-point order.
SELECT campaign, CAST(row_number() OVER (ORDER BY campaign) AS INTEGER) AS position
FROM (SELECT DISTINCT campaign FROM ad_daily WHERE campaign <> '' AND ad_group <> '' AND day IS NOT NULL)
