-- uses: voucher_history
WITH refs(ref_name, target, listed) AS (
    SELECT 'order_items.order_id', 'order', list(order_id::TEXT) FROM order_items
    UNION ALL SELECT 'order_payments.parent_id', 'order', list(parent_id::TEXT) FROM order_payments
    UNION ALL SELECT 'order_activity.order_id', 'order', list(order_id::TEXT) FROM order_activity
    UNION ALL SELECT 'order_items.product_id', 'product', list(product_id::TEXT) FROM order_items
    UNION ALL SELECT 'shop_orders.billing_address_id', 'address', list(billing_address_id::TEXT)
        FROM shop_orders
    UNION ALL SELECT 'shop_orders.shipping_address_id', 'address', list(shipping_address_id::TEXT)
        FROM shop_orders
    UNION ALL SELECT 'shop_orders.customer_id', 'account', list(customer_id::TEXT) FROM shop_orders
    UNION ALL SELECT 'shop_orders.customer_group_id', 'group', list(customer_group_id::TEXT)
        FROM shop_orders
    UNION ALL SELECT 'gift_vouchers.history', 'number', list(order_increment_id)
        FROM voucher_history
), known(target, value) AS (
    SELECT 'order', entity_id::TEXT FROM shop_orders
    UNION SELECT 'number', increment_id FROM shop_orders
    UNION SELECT 'product', entity_id::TEXT FROM catalog_products
    UNION SELECT 'address', entity_id::TEXT FROM order_addresses
    UNION SELECT 'account', entity_id::TEXT FROM customer_accounts
    UNION SELECT 'group', lookup_id::TEXT FROM shop_lookups WHERE kind = 'customer_group'
), lost AS (
    SELECT ref_name, count(value) AS orphans, count(DISTINCT value) AS missing_keys
    FROM (SELECT ref_name, target, unnest(listed) AS value FROM refs)
    ANTI JOIN known USING (target, value) GROUP BY ref_name
)
SELECT ref_name, coalesce(len(listed), 0) AS checked,
    coalesce(len(listed) - list_count(listed), 0) AS null_refs,
    coalesce(orphans, 0) AS orphans, coalesce(missing_keys, 0) AS missing_keys
FROM refs LEFT JOIN lost USING (ref_name)
