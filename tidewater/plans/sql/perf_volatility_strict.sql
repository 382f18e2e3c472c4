-- Strict robust volatility of CPA, CTR and CPC over full 7-row frames.
WITH clean AS (
  SELECT account_id, campaign, CAST(TRY_CAST(trim(day) AS DATE) AS DATE) AS day,
         CAST(trunc(coalesce(CASE WHEN regexp_full_match(replace(impressions, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(replace(impressions, ',', '')) AS DOUBLE) END, 0)) AS BIGINT) AS impressions,
         CAST(trunc(coalesce(CASE WHEN regexp_full_match(replace(clicks, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(replace(clicks, ',', '')) AS DOUBLE) END, 0)) AS BIGINT) AS clicks,
         CAST(coalesce(CASE WHEN regexp_full_match(replace(cost, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(replace(cost, ',', '')) AS DOUBLE) END, 0) AS DOUBLE) AS cost,
         CAST(coalesce(CASE WHEN regexp_full_match(replace(conversions, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(trim(replace(conversions, ',', '')) AS DOUBLE) END, 0) AS DOUBLE) AS conversions
  FROM perf_rows
  WHERE regexp_full_match(trim(day), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(trim(day) AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, campaign, TRY_CAST(trim(day) AS DATE)
          ORDER BY coalesce(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') DESC,
                   line_no DESC, file_name DESC) = 1
),
m AS (
  SELECT account_id, campaign, day, CAST(clicks AS DOUBLE) / nullif(impressions, 0) AS ctr,
         cost / nullif(conversions, 0) AS cpa, cost / nullif(clicks, 0) AS cpc FROM clean
), w AS (
  SELECT *, count(*) OVER f AS n,
    count(cpa) OVER f AS n_cpa, median(cpa) OVER f AS m_cpa, mad(cpa) OVER f AS d_cpa,
    count(ctr) OVER f AS n_ctr, median(ctr) OVER f AS m_ctr, mad(ctr) OVER f AS d_ctr,
    count(cpc) OVER f AS n_cpc, median(cpc) OVER f AS m_cpc, mad(cpc) OVER f AS d_cpc
  FROM m WINDOW f AS (PARTITION BY account_id, campaign ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), z AS (
  SELECT *,
    CASE WHEN n = 7 AND n_cpa = 7 THEN abs(cpa - m_cpa) / nullif(d_cpa / 0.6745, 0) END AS z_cpa,
    CASE WHEN n = 7 AND n_ctr = 7 THEN abs(ctr - m_ctr) / nullif(d_ctr / 0.6745, 0) END AS z_ctr,
    CASE WHEN n = 7 AND n_cpc = 7 THEN abs(cpc - m_cpc) / nullif(d_cpc / 0.6745, 0) END AS z_cpc,
    coalesce((n = 7 AND n_cpa = 7 AND d_cpa = 0) OR (n = 7 AND n_ctr = 7 AND d_ctr = 0)
             OR (n = 7 AND n_cpc = 7 AND d_cpc = 0), false) AS zero_mad
  FROM w
)
SELECT account_id, campaign, day, z_cpa, z_ctr, z_cpc, zero_mad,
       sqrt((0.5 * z_cpa * z_cpa + 0.25 * z_ctr * z_ctr + 0.25 * z_cpc * z_cpc) / 1.0) AS perf_vol
FROM z
