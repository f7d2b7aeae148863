-- uses: used_addresses
SELECT * EXCLUDE (origin, address_type) REPLACE (trim(province, ' ') AS province)
FROM used_addresses WHERE origin = 'billing' AND lower(address_type) = 'billing'
QUALIFY row_number() OVER (PARTITION BY email ORDER BY address_id DESC) = 1
