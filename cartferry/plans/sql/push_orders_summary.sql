-- uses: prime_orders, order_address_slots, badly_phoned_addresses, record_target_ids
WITH judged AS (
    SELECT *, line_item_count > 0 AS delivered,
        order_id IN (
            SELECT order_id
            FROM (SELECT order_id, phone FROM prime_orders
                UNION SELECT order_id, phone FROM order_address_slots)
            WHERE phone IN (SELECT phone FROM badly_phoned_addresses)
        ) AS bad_phone
    FROM prime_orders
    WHERE name NOT IN (SELECT record_key FROM record_target_ids WHERE entity = 'order')
)
SELECT name, if(bad_phone OR NOT delivered, 2, 1) AS attempts,
    if(delivered, bad_phone::INT, 2) AS errors_logged, delivered,
    concat_ws(',', if(delivered AND closed_at IS NOT NULL, 'close', NULL),
        if(delivered AND cancelled_at IS NOT NULL, 'cancel', NULL)) AS follow_ups
FROM judged
