-- Tax on each promotion's price, total with tax, percentage label and gift card value.
WITH p AS (SELECT id, promotion_type, tax.ratio AS ratio, coalesce(price, 0) AS price FROM promotions)
SELECT id,
       CAST(CASE WHEN ratio IS NULL THEN 0 ELSE round(price * ratio, 2) END AS DECIMAL(18,2)) AS tax_amount,
       CAST(CASE WHEN ratio IS NULL THEN price ELSE round(price * (1 + ratio), 2) END AS DECIMAL(18,2)) AS total,
       CASE WHEN ratio IS NOT NULL THEN CAST(CAST(round(ratio * 100, 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS tax_label,
       CAST(CASE WHEN promotion_type = 'gift_card'
                 THEN CASE WHEN ratio IS NULL THEN price ELSE round(price * (1 + ratio), 2) END ELSE 0 END AS DECIMAL(18,2)) AS gift_card_value
FROM p
