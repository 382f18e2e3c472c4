-- Creative of each ad from its first valid row.
WITH v AS (
  SELECT *, concat_ws(' > ', coalesce(campaign, ''), coalesce(ad_group, ''), coalesce(ad_type, ''),
                      coalesce(headlines[1], ''), coalesce(descriptions[1], '')) AS ad_id
  FROM ad_daily WHERE campaign <> '' AND ad_group <> '' AND day IS NOT NULL
), f AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY row_id) = 1
)
SELECT ad_id, campaign, ad_group, coalesce(final_url, '') AS final_url,
       coalesce(list_filter(headlines, lambda x: x IS NOT NULL AND x <> '' AND trim(x) <> '--'), []) AS headlines,
       coalesce(list_filter(descriptions, lambda x: x IS NOT NULL AND x <> '' AND trim(x) <> '--'), []) AS descriptions
FROM f
