SELECT entity_id AS order_id, increment_id AS name, lower(trim(customer_email, ' ')) AS email,
    round(subtotal, 2)::DECIMAL(10, 2) AS subtotal_price, subtotal_price AS total_line_items_price,
    round(-discount_amount, 2)::DECIMAL(10, 2) AS total_discounts,
    round(grand_total, 2)::DECIMAL(10, 2) AS total_price,
    round(tax_amount, 2)::DECIMAL(10, 2) AS total_tax,
    round(weight::DECIMAL(24, 4) * 453.592)::BIGINT AS total_weight,
    'en-US' AS customer_locale, 'USD' AS currency, 'api' AS source_name,
    created_at - INTERVAL 5 HOUR AS processed_at,
    if(lower(status) IN ('canceled', 'closed'), 'customer', '') AS cancel_reason,
    if(cancel_reason = '', NULL, updated_at - INTERVAL 5 HOUR) AS cancelled_at,
    gift_message AS note
FROM shop_orders
