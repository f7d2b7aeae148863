-- uses: buyers, used_addresses, default_addresses, address_book_addresses
-- uses: name_spellings, street_lines, phone_forms
WITH gathered AS (
    SELECT * EXCLUDE (address_type) FROM used_addresses
    UNION ALL BY NAME SELECT *, 'default' AS origin FROM default_addresses
    UNION ALL BY NAME
    SELECT * EXCLUDE (address_id, region_id, account_id), 'book' AS origin
    FROM address_book_addresses
)
SELECT email, origin, address_id AS source_id, (origin = 'default')::INT AS is_default,
    f.address_first AS first_name, l.address_last AS last_name,
    replace(company, '"', '') AS company, address1, address2, city, province, country_code, zip,
    clean_phone,
    if(clean_phone != '' AND email > min(email) OVER (PARTITION BY clean_phone), '', clean_phone)
        AS phone
FROM gathered g
JOIN street_lines USING (street)
LEFT JOIN name_spellings f ON f.typed = g.first_name
LEFT JOIN name_spellings l ON l.typed = g.last_name
LEFT JOIN phone_forms p ON p.typed = g.phone
WHERE email IN (SELECT email FROM buyers)
