-- Promotion availability, type flags, type label and short description.
SELECT id, coalesce(is_active, false) AND coalesce(is_visible, false) AS is_available,
       coalesce(promotion_type = 'gift_card', false) AS is_gift_card,
       coalesce(promotion_type = 'discount', false) AS is_discount,
       coalesce(client_type = 'new', false) AS new_clients_only,
       coalesce(affect_services, false) OR coalesce(affect_products, false) OR coalesce(affect_packages, false)
         OR coalesce(affect_paid_attributes, false) OR coalesce(affect_memberships, false) AS affects_anything,
       CASE WHEN promotion_type = 'gift_card'
              THEN currency || ' ' || CAST(CAST(round(CASE WHEN tax.ratio IS NULL THEN price ELSE price * (1 + tax.ratio) END, 2) AS DECIMAL(38,2)) AS VARCHAR) || ' gift card'
            WHEN promotion_type = 'discount' AND discount_type = 'fixed_amount'
              THEN currency || ' ' || CAST(CAST(round(discount, 2) AS DECIMAL(38,2)) AS VARCHAR) || ' off'
            WHEN promotion_type = 'discount'
              THEN regexp_replace(regexp_replace(CAST(discount AS VARCHAR), '0+$', ''), '\.$', '') || '% off'
            ELSE 'Unknown' END AS type_label,
       CASE WHEN length(description) > 100 THEN substr(description, 1, 100) || '...' ELSE description END AS short_description
FROM promotions
