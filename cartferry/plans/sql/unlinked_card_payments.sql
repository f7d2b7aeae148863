-- uses: voucher_history, record_target_ids
SELECT entity_id AS order_id, increment_id AS name, count(DISTINCT giftvoucher_id) AS cards,
    sum(round(amount, 2))::DECIMAL(20, 2) AS amount
FROM voucher_history JOIN shop_orders ON increment_id = order_increment_id
WHERE amount > 0
    AND NOT EXISTS (FROM record_target_ids WHERE entity = 'gift_card' AND record_key = gift_code)
GROUP BY entity_id, increment_id
