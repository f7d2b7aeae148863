SELECT source_table, source_id, lower(trim(typed, ' ')) AS email,
    email IS DISTINCT FROM typed AS changed
FROM (
    SELECT 'shop_orders', entity_id, customer_email FROM shop_orders
    UNION ALL SELECT 'customer_accounts', entity_id, email FROM customer_accounts
    UNION ALL SELECT 'gift_vouchers', giftvoucher_id, customer_email FROM gift_vouchers
) t(source_table, source_id, typed)
