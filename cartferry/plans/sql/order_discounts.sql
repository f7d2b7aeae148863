SELECT entity_id AS order_id, coupon_code AS code, 'fixed_amount' AS type,
    round(-discount_amount, 2)::DECIMAL(10, 2) AS amount
FROM shop_orders WHERE discount_amount != 0
