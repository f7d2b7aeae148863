-- All transactions of known orders, the sales of zero included.
-- uses: voucher_history, record_target_ids
WITH paid AS (
    SELECT *, CASE WHEN starts_with(lower(pay_method), 'auth') THEN 'authorize_net'
        WHEN starts_with(lower(pay_method), 'paypal') THEN 'paypal' ELSE '' END AS gateway
    FROM order_payments WHERE parent_id IN (SELECT entity_id FROM shop_orders)
)
SELECT order_id, kind, gateway, reference AS "authorization",
    round(stored, 2)::DECIMAL(10, 2) AS amount, 'success' AS status, gift_card_id
FROM (
    SELECT parent_id, 'sale', gateway, last_trans_id, amount_paid, NULL::BIGINT
    FROM paid WHERE amount_paid >= 0
    UNION ALL
    SELECT parent_id, 'refund', gateway, last_trans_id, amount_refunded, NULL
    FROM paid WHERE amount_refunded > 0
    UNION ALL
    SELECT entity_id, 'sale', 'gift_card', '', amount, target_id
    FROM voucher_history
    JOIN shop_orders ON increment_id = order_increment_id
    JOIN record_target_ids ON entity = 'gift_card' AND record_key = gift_code
    WHERE amount > 0
) t(order_id, kind, gateway, reference, stored, gift_card_id)
