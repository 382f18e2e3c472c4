-- Each account's newest export file, its export date and row count.
WITH tagged AS (SELECT *, TRY_CAST(regexp_extract(file_name, 'Account (\d+)', 1) AS BIGINT) AS account_id FROM export_rows),
files AS (SELECT account_id, arg_max(file_name, (file_modified, file_name)) AS file_name FROM tagged GROUP BY account_id),
latest AS (SELECT t.* FROM tagged t JOIN files f USING (account_id, file_name))
SELECT account_id, file_name,
       coalesce(TRY_CAST(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE), DATE '2026-09-01') AS export_date,
       count(*) AS rows
FROM latest GROUP BY account_id, file_name
