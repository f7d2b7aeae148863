-- uses: buyers, prime_products, prime_orders, gift_card_documents_summary, record_target_ids
SELECT entity, record_key,
    row_number() OVER (PARTITION BY entity ORDER BY buyer, source_id DESC, record_key) AS send_rank,
    'post' AS method, '/' || entity || 's.json' AS endpoint
FROM (
    SELECT 'customer' AS entity, email AS record_key FROM buyers
    UNION ALL BY NAME
    SELECT 'gift_card' AS entity, original_code AS record_key FROM gift_card_documents_summary
    UNION ALL BY NAME
    SELECT 'order' AS entity, name AS record_key, email AS buyer FROM prime_orders
    UNION ALL BY NAME
    SELECT 'product' AS entity, handle AS record_key, source_id FROM prime_products
) ANTI JOIN record_target_ids USING (entity, record_key)
