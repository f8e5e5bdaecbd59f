SELECT * REPLACE (lower(hex(password_hash)) AS password_hash)
FROM members
WHERE date_joined < DATE '2021-01-01'
