-- uses: own_designs, pivot_product_attributes
SELECT item_id, order_id, coalesce(c.sku, i.sku) AS sku, coalesce(title, item_name) AS title,
    round(qty_ordered)::INT AS quantity, round(i.price, 2)::DECIMAL(10, 2) AS price,
    round(i.weight::DECIMAL(24, 4) * 453.592)::BIGINT AS grams,
    round(tax_amount, 2)::DECIMAL(10, 2) AS total_tax,
    round(discount_amount, 2)::DECIMAL(10, 2) AS total_discount,
    coalesce(lower(rtrim(i.sku, ' ')) = 'gift-card', true)::INT AS gift_card,
    1 - gift_card AS requires_shipping, 1 - gift_card AS taxable, 'manual' AS fulfillment_service,
    if(order_id IN (SELECT order_id FROM order_activity WHERE kind = 'shipment'), 'fulfilled', NULL)
        AS fulfillment_status,
    cart_params, design_params
FROM order_items i
LEFT JOIN catalog_products c ON c.entity_id = i.product_id
LEFT JOIN pivot_product_attributes USING (product_id)
LEFT JOIN own_designs USING (item_id)
WHERE order_id IN (SELECT entity_id FROM shop_orders)
