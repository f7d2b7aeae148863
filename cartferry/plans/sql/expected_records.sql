-- uses: buyers, prime_products, product_variants, prime_orders, gift_card_documents_summary
SELECT 'customer' AS entity, email AS record_key, email AS natural_key FROM buyers
UNION ALL BY NAME
SELECT 'gift_card' AS entity, original_code AS record_key, code AS natural_key,
    initial_value AS amount, (disabled_at IS NOT NULL)::INT AS voided
FROM gift_card_documents_summary
UNION ALL BY NAME
SELECT 'order' AS entity, name AS record_key, '#' || name AS natural_key, total_price AS amount,
    line_item_count AS line_count, (cancelled_at IS NOT NULL)::INT AS voided
FROM prime_orders QUALIFY order_id = min(order_id) OVER (PARTITION BY name)
UNION ALL BY NAME
SELECT 'product' AS entity, handle AS record_key, handle AS natural_key, v.price AS amount
FROM prime_products LEFT JOIN product_variants v ON product_id = source_id
