-- Every non-empty email with each of its billing phones that has ten digits, not all alike.
-- uses: used_addresses
SELECT DISTINCT email, digits AS phone
FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM used_addresses)
WHERE origin = 'billing' AND email != '' AND length(digits) = 10 AND digits != repeat(digits[1], 10)
