-- uses: screened_products
SELECT key_kind, source_id, lower(rtrim(stored, ' ')) AS natural_key,
    count(*) OVER holding AS holders, min(source_id) OVER holding AS first_source_id
FROM (
    SELECT 'handle', entity_id, handle FROM screened_products
    UNION ALL SELECT 'gift_code', giftvoucher_id, gift_code FROM gift_vouchers
    UNION ALL SELECT 'email', entity_id, trim(email, ' ') FROM customer_accounts
) t(key_kind, source_id, stored)
WHERE stored IS NOT NULL
WINDOW holding AS (PARTITION BY key_kind, lower(rtrim(stored, ' ')))
QUALIFY holders > 1
