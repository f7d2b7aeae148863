-- uses: buyers, prime_products, prime_orders, prime_gift_cards, gift_card_documents_summary
-- uses: voucher_history
SELECT entity, staged, delivered, follow_ups::BIGINT AS follow_ups, linked::BIGINT AS linked
FROM (
    SELECT 'customer', count(*), count(*), 0, 0 FROM buyers
    UNION ALL
    SELECT 'product', count(*), count(*), 0, 0 FROM prime_products
    UNION ALL
    SELECT 'gift_card', count(*), count(original_code), count(d.disabled_at),
        count(original_code) FILTER (lower(trim(customer_email, ' ')) IN (SELECT email FROM buyers))
    FROM prime_gift_cards c
    JOIN gift_vouchers ON giftvoucher_id = source_id
    LEFT JOIN gift_card_documents_summary d ON original_code = c.code
    UNION ALL
    SELECT 'order', count(*), count(*), count(closed_at) + count(cancelled_at), (
        SELECT count(*) FROM voucher_history JOIN prime_orders ON name = order_increment_id
        WHERE amount >= 0.005
            AND gift_code IN (SELECT original_code FROM gift_card_documents_summary))
    FROM prime_orders
) t(entity, staged, delivered, follow_ups, linked)
