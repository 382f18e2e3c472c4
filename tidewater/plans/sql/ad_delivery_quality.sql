-- Per account and day: rows, distinct rows, late loads, empty metric cells and repeated deliveries.
SELECT account_id, day, count(*) AS rows, count(DISTINCT row_id) AS distinct_rows,
       count(*) FILTER (WHERE datediff('day', day, CAST(loaded_at AS DATE)) >= 14) AS late_rows,
       CAST(sum(CAST(impressions IS NULL AS INTEGER) + CAST(clicks IS NULL AS INTEGER) + CAST(cost IS NULL AS INTEGER)
                + CAST(conversions IS NULL AS INTEGER) + CAST(revenue IS NULL AS INTEGER)) AS BIGINT) AS missing_metric_cells,
       count(*) FILTER (WHERE device IS NULL) AS missing_device,
       count(*) FILTER (WHERE country IS NULL) AS missing_country,
       count(*) - count(DISTINCT row_id) AS repeated_rows
FROM ad_daily GROUP BY account_id, day
