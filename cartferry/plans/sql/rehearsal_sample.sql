-- uses: grouped_orders, used_addresses
SELECT email, count(*) AS order_count,
    sum((SELECT count(*) FROM order_items WHERE order_id = entity_id))::BIGINT AS item_count,
    sum((SELECT count(*) FROM order_payments WHERE parent_id = entity_id))::BIGINT AS payment_count,
    sum((SELECT count(*) FROM order_activity WHERE order_id = entity_id))::BIGINT AS activity_count,
    (SELECT count(DISTINCT address_id) FROM used_addresses a WHERE a.email = o.email)
        AS address_count
FROM grouped_orders o WHERE sha256(email)[1:2] < '1a' GROUP BY email
