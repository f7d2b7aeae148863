-- What a dry run makes of each record that has a document, delivered before or not.
-- uses: buyers, badly_phoned_addresses, gift_card_documents_summary, prime_products
-- uses: prime_orders, order_address_slots
SELECT 'customer' AS entity, email AS record_key, true AS accepted,
    1 + (email IN (SELECT email FROM badly_phoned_addresses))::INT AS attempts, '' AS follow_ups
FROM buyers
UNION ALL
SELECT 'gift_card', original_code, (initial_value >= 0) IS TRUE, 1,
    if(disabled_at IS NULL, '', 'disable')
FROM gift_card_documents_summary
UNION ALL
SELECT 'product', handle, variant_count > 0, 1, '' FROM prime_products
UNION ALL
SELECT 'order', name, line_item_count > 0,
    1 + (line_item_count = 0 OR order_id IN (
        SELECT order_id
        FROM (SELECT order_id, phone FROM prime_orders
            UNION SELECT order_id, phone FROM order_address_slots)
        WHERE phone IN (SELECT phone FROM badly_phoned_addresses)))::INT,
    concat_ws(',', if(closed_at IS NULL, NULL, 'close'), if(cancelled_at IS NULL, NULL, 'cancel'))
FROM prime_orders QUALIFY order_id = min(order_id) OVER (PARTITION BY name)
