-- uses: order_headers, customer_addresses, order_financial_status, order_completion
-- uses: order_line_items, order_transactions, order_tax_lines, order_discounts, order_fulfillments
SELECT h.order_id, name, h.email, phone, total_price, total_discounts, total_weight, processed_at,
    cancelled_at, financial_status, processing_method, fulfillment_status, closed_at, tags,
    (SELECT count(*) FROM order_line_items c WHERE c.order_id = h.order_id) AS line_item_count,
    (SELECT count(*) FROM order_transactions c WHERE c.order_id = h.order_id) AS transaction_count,
    (SELECT count(*) FROM order_tax_lines c WHERE c.order_id = h.order_id) AS tax_line_count,
    (SELECT count(*) FROM order_discounts c WHERE c.order_id = h.order_id) AS discount_count,
    (SELECT count(*) FROM order_fulfillments c WHERE c.order_id = h.order_id) AS fulfillment_count
FROM order_headers h
JOIN customer_addresses a ON a.email = h.email AND origin = 'default'
JOIN order_financial_status USING (order_id)
JOIN order_completion USING (order_id)
