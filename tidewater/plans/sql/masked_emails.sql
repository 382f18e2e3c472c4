-- Masked email: first character, four asterisks, '@' and the domain.
SELECT id, CASE WHEN email IS NULL OR email = '' THEN ''
                ELSE substr(split_part(email, '@', 1), 1, 1) || '****@' ||
                     CASE WHEN contains(email, '@') THEN split_part(email, '@', 2) ELSE '' END END AS masked_email
FROM patrons
