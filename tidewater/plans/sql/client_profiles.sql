-- Client flags and display address.
SELECT id, NOT coalesce(is_deleted, false) AS is_active,
       coalesce(can_be_edited, false) AND NOT coalesce(is_deleted, false) AS is_editable,
       coalesce(email_promo_subscribed, false) OR coalesce(sms_promo_subscribed, false) AS is_subscribed,
       coalesce(address1, '') <> '' AND coalesce(city, '') <> '' AND coalesce(state_id, '') <> ''
         AND coalesce(zip, '') <> '' AND country_id IS NOT NULL AS has_complete_address,
       CASE WHEN coalesce(full_address, '') <> '' THEN full_address
            WHEN concat_ws(', ', nullif(address1, ''), nullif(address2, ''), nullif(city, ''), nullif(state_id, ''), nullif(zip, '')) <> ''
            THEN concat_ws(', ', nullif(address1, ''), nullif(address2, ''), nullif(city, ''), nullif(state_id, ''), nullif(zip, ''))
            ELSE 'No address available' END AS address
FROM patrons
