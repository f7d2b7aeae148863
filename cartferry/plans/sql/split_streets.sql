-- uses: street_lines
SELECT entity_id AS address_id, address1, address2,
    replace(coalesce(company, ''), '"', '') AS company
FROM order_addresses a JOIN street_lines s ON s.street = coalesce(a.street, '')
