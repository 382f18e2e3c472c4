-- Spend per campaign and day against the budget in force.
WITH spend AS (
  SELECT account_id, trim(campaign) AS campaign, day, coalesce(sum(cost), 0) AS spend
  FROM (SELECT * FROM ad_daily QUALIFY row_number() OVER (PARTITION BY row_id) = 1) GROUP BY ALL
), tagged AS (
  SELECT *, CAST(regexp_extract(file_name, 'Account (\d+)', 1) AS BIGINT) AS account_id FROM export_rows
), exports AS (
  SELECT DISTINCT account_id, file_name, file_modified FROM tagged
), in_force AS (
  SELECT s.*, e.file_name, e.file_modified FROM spend s LEFT JOIN exports e ON e.account_id = s.account_id AND CAST(e.file_modified AS DATE) <= s.day
  QUALIFY row_number() OVER (PARTITION BY s.account_id, s.campaign, s.day ORDER BY e.file_modified DESC, e.file_name DESC) = 1
), budgets AS (
  SELECT account_id, file_name, trim(campaign) AS campaign, trim(replace(arg_max(budget, line_no), ',', '')) AS budget
  FROM tagged
  WHERE trim(coalesce(ad_group, '')) = '' AND budget <> '' AND concat(headline_1, headline_2, headline_3, description_1, description_2, path_1,
    callout_text, phone_number, keyword, location, radius) = ''
  GROUP BY ALL
), priced AS (
  SELECT f.*, CASE WHEN regexp_full_match(b.budget, '[0-9]+(\.[0-9]+)?') THEN CAST(b.budget AS DOUBLE) END AS amount
  FROM in_force f LEFT JOIN budgets b ON b.account_id = f.account_id AND b.file_name = f.file_name AND b.campaign = f.campaign
)
SELECT account_id, campaign, day, spend, amount AS budget, CASE WHEN amount <> 0 THEN spend / amount END AS used, file_name AS export_file FROM priced
