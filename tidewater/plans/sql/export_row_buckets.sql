-- Node level and bucket of each row of every account's newest export.
WITH tagged AS (SELECT *, TRY_CAST(regexp_extract(file_name, 'Account (\d+)', 1) AS BIGINT) AS account_id FROM export_rows),
files AS (SELECT account_id, arg_max(file_name, (file_modified, file_name)) AS file_name FROM tagged GROUP BY account_id),
latest AS (SELECT t.* FROM tagged t JOIN files f USING (account_id, file_name)),
k AS (SELECT *, trim(coalesce(campaign, '')) AS c, trim(coalesce(ad_group, '')) AS g, trim(coalesce(asset_group, '')) AS a FROM latest),
b AS (
  SELECT *, CASE WHEN g = '' THEN 'campaign' WHEN a <> '' THEN 'asset_group' ELSE 'ad_group' END AS level,
    CASE WHEN coalesce(headline_1, '') <> '' OR coalesce(headline_2, '') <> '' OR coalesce(headline_3, '') <> ''
           OR coalesce(description_1, '') <> '' OR coalesce(description_2, '') <> '' OR coalesce(path_1, '') <> '' THEN 'ads'
         WHEN coalesce(callout_text, '') <> '' OR coalesce(phone_number, '') <> '' THEN 'extensions'
         WHEN coalesce(keyword, '') <> '' OR coalesce(location, '') <> '' OR coalesce(radius, '') <> '' THEN 'criteria'
         ELSE 'settings' END AS bucket
  FROM k WHERE c <> '')
SELECT line_id, account_id, c AS campaign, g AS ad_group, a AS asset_group, level, bucket FROM b
