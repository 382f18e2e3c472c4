-- Ten-digit phones of clients with a raw phone.
SELECT id, name, phone AS raw_phone,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS digits
FROM patrons WHERE phone IS NOT NULL AND phone <> ''
