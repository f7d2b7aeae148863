-- uses: phone_forms
SELECT entity_id AS address_id, clean_phone AS phone, coalesce(phone_ext, '') AS phone_ext
FROM order_addresses LEFT JOIN phone_forms ON typed = telephone
