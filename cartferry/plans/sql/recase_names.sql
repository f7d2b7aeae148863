-- uses: name_spellings
SELECT entity_id AS address_id, f.address_first AS first_name, l.address_last AS last_name
FROM order_addresses
JOIN name_spellings f ON f.typed = coalesce(trim(firstname, ' '), '')
JOIN name_spellings l ON l.typed = coalesce(trim(lastname, ' '), '')
