-- uses: grouped_orders, buyers, default_addresses, screened_products, screened_cards
FROM (
    SELECT 'order', entity_id, CASE WHEN email IS NULL THEN 'no_email'
        WHEN email NOT IN (SELECT email FROM buyers) THEN 'no_customer'
        WHEN email NOT IN (SELECT email FROM default_addresses) THEN 'no_default_address' END
    FROM grouped_orders
    UNION
    SELECT 'account', entity_id, CASE WHEN email IS NULL THEN 'no_email'
        WHEN email NOT IN (SELECT email FROM buyers) THEN 'no_customer'
        WHEN entity_id > min(entity_id) OVER (PARTITION BY email) THEN 'second_account' END
    FROM (SELECT entity_id, lower(trim(email, ' ')) AS email FROM customer_accounts)
    UNION SELECT 'product', entity_id, reason FROM screened_products
    UNION SELECT 'gift_card', giftvoucher_id, reason FROM screened_cards
) t(entity, source_id, reason)
WHERE reason IS NOT NULL
