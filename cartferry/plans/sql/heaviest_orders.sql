-- uses: order_line_items, order_tax_lines, order_fulfillments
SELECT order_id, increment_id AS name, count(*) - 1 AS child_rows,
    sum(overhead + strlen(concat(text)))::BIGINT AS estimated_bytes
FROM (
    SELECT entity_id AS order_id, 1400 AS overhead, gift_message AS text FROM shop_orders
    UNION ALL SELECT order_id, 2, comment_text FROM order_activity
        WHERE kind = 'history' AND lower(entity_name) = 'order' AND comment_text IS NOT NULL
    UNION ALL SELECT order_id, 130, concat(sku, title, cart_params, design_params)
        FROM order_line_items
    UNION ALL SELECT parent_id, 110, last_trans_id FROM order_payments WHERE amount_paid >= 0
    UNION ALL SELECT parent_id, 110, last_trans_id FROM order_payments WHERE amount_refunded > 0
    UNION ALL SELECT order_id, 50, title FROM order_tax_lines
    UNION ALL SELECT order_id, 3, tracking_number FROM order_fulfillments
) JOIN shop_orders ON entity_id = order_id
GROUP BY ALL ORDER BY estimated_bytes DESC, order_id LIMIT 100
