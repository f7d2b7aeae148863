-- The personalizations that were saved for their line's own order.
SELECT item_id, design_no::INT AS design_no, cart_params, design_params
FROM (
    SELECT item_id, order_id, generate_subscripts(personalizations, 1) AS design_no,
        unnest(personalizations, recursive := true)
    FROM order_items
) JOIN shop_orders ON entity_id = order_id AND increment_id = order_increment_id
