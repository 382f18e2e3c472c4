-- Ads whose creative text contains 'gift', any case.
WITH v AS (
  SELECT *, concat_ws(' > ', coalesce(campaign, ''), coalesce(ad_group, ''), coalesce(ad_type, ''),
                      coalesce(headlines[1], ''), coalesce(descriptions[1], '')) AS ad_id
  FROM ad_daily WHERE campaign <> '' AND ad_group <> '' AND day IS NOT NULL
), f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY row_id) = 1)
SELECT ad_id, campaign, ad_group FROM f
WHERE contains(lower(concat_ws(' ', coalesce(final_url, ''),
      array_to_string(list_filter(headlines, lambda x: x IS NOT NULL AND x <> '' AND trim(x) <> '--'), ' '),
      array_to_string(list_filter(descriptions, lambda x: x IS NOT NULL AND x <> '' AND trim(x) <> '--'), ' '),
      campaign, ad_group)), 'gift')
