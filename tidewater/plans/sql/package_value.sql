-- Package contents value, savings percentage and price with tax.
WITH v AS (
  SELECT id, price, tax_ratio,
         coalesce((SELECT sum(coalesce(CASE WHEN x.kind = 'service' THEN x.price ELSE x.price * x.quantity END, 0))
                   FROM unnest(contents) t(x)), 0) AS total_value
  FROM offerings WHERE kind = 'package')
SELECT id, CAST(total_value AS DECIMAL(18,2)) AS total_value,
       CAST(CASE WHEN price IS NOT NULL AND total_value > price
                 THEN round(CAST((total_value - price) * 100 AS DECIMAL(38,6)) / total_value, 0) ELSE 0 END AS BIGINT) AS savings_pct,
       CAST(round(CASE WHEN tax_ratio IS NULL THEN price ELSE price * (1 + tax_ratio) END, 2) AS DECIMAL(18,2)) AS price_with_tax
FROM v
