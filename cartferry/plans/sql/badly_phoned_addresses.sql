-- The staged addresses whose phone a dry run refuses.
-- uses: customer_addresses
FROM customer_addresses
WHERE phone != '' AND NOT regexp_full_match(phone, '[0-9]{3}-[0-9]{3}-[0-9]{4}(;ext=[0-9]+)?')
