-- Absolute http(s) URLs of pages and ads split into origin, directory, stem and extension, counted.
WITH u AS (
  SELECT url FROM site_pages UNION ALL SELECT final_url FROM ad_daily
), m AS (
  SELECT regexp_extract(url, '^(?i)(https?)://([^/?#:@]+)(?::(\d*))?([^?#]*)', ['s', 'h', 'p', 'path']) AS g
  FROM u WHERE url IS NOT NULL AND regexp_matches(url, '^(?i)(https?)://([^/?#:@]+)(?::(\d*))?([^?#]*)')
), parts AS (
  SELECT lower(g.s) || '://' || lower(g.h) ||
         CASE WHEN g.p <> '' AND g.p <> (CASE WHEN lower(g.s) = 'https' THEN '443' ELSE '80' END) THEN ':' || g.p ELSE '' END AS origin,
         CASE WHEN g.path = '' THEN '/' ELSE g.path END AS path
  FROM m WHERE g.h <> ''
), f AS (
  SELECT origin, regexp_extract(path, '^(.*/)', 1) AS directory, regexp_extract(path, '([^/]*)$', 1) AS file FROM parts
), e AS (SELECT *, regexp_extract(file, '(\.[^.]*)$', 1) AS extension FROM f)
SELECT origin, directory, left(file, length(file) - length(extension)) AS stem, extension, count(*) AS urls
FROM e GROUP BY ALL
