-- uses: current_attributes, address_book_addresses, buyers
WITH saved AS (
    SELECT entity_id AS address_id, max(parent_id) FILTER (attribute_id = 25) AS account_id,
        max(text_value) FILTER (attribute_id = 27) AS country_code,
        max(text_value) FILTER (attribute_id = 28) AS region_name, count(*) AS attributes
    FROM current_attributes
    WHERE entity_type_id = 2 AND attribute_id IN (24, 25, 26, 27, 28, 30, 31) GROUP BY entity_id
), named_accounts AS (
    SELECT entity_id FROM customer_accounts JOIN current_attributes USING (entity_id)
    WHERE entity_type_id = 1 AND attribute_id IN (5, 7) GROUP BY entity_id HAVING count(*) = 2
)
SELECT * EXCLUDE (attributes),
    CASE WHEN attributes < 7 THEN 'missing_attribute'
        WHEN NOT EXISTS (FROM named_accounts WHERE entity_id = account_id) THEN 'no_named_account'
        WHEN NOT EXISTS (
            FROM shop_lookups
            WHERE kind = 'country' AND lower(rtrim(code, ' ')) = lower(rtrim(country_code, ' '))
        ) THEN 'unknown_country'
        WHEN address_id NOT IN (SELECT address_id FROM address_book_addresses) THEN 'unknown_region'
        WHEN address_id IN (SELECT address_id FROM address_book_addresses WHERE email IS NULL)
            THEN 'no_email'
        ELSE 'no_customer'
    END AS reason
FROM saved ANTI JOIN (FROM address_book_addresses SEMI JOIN buyers USING (email)) USING (address_id)
