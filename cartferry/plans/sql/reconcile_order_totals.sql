-- uses: voucher_history
WITH terms(order_id, gap, amount) AS (
    SELECT entity_id, unnest(['line', 'tax', 'paid', 'total', 'total', 'total', 'total', 'total']),
        unnest([subtotal, tax_amount, grand_total, grand_total, -subtotal, -discount_amount,
            -tax_amount, -shipping_amount])::DECIMAL(30, 8)
    FROM shop_orders
    UNION ALL SELECT order_id, 'line', -qty_ordered::DECIMAL(19, 4) * price FROM order_items
    UNION ALL SELECT entity_id, 'tax', -unnest(taxes).amount FROM shop_orders
    UNION ALL SELECT parent_id, 'paid', -amount_paid FROM order_payments
    UNION ALL SELECT entity_id, 'paid', -amount
        FROM voucher_history JOIN shop_orders ON increment_id = order_increment_id
        WHERE action_code = 5
), gaps AS (
    SELECT order_id, sum(amount) FILTER (gap = 'line') AS line_gap,
        sum(amount) FILTER (gap = 'tax') AS tax_gap,
        sum(amount) FILTER (gap = 'total') AS total_gap,
        sum(amount) FILTER (gap = 'paid' AND lower(status) IN ('complete', 'processing', 'closed'))
            AS paid_gap
    FROM terms JOIN shop_orders ON entity_id = order_id GROUP BY order_id
)
FROM (SELECT order_id, round(coalesce(COLUMNS('.*_gap'), 0), 2)::DECIMAL(20, 2) FROM gaps)
WHERE line_gap != 0 OR tax_gap != 0 OR total_gap != 0 OR paid_gap != 0
