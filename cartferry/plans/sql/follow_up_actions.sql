-- uses: record_target_ids, order_headers, stream_order_status
SELECT entity, record_key, action,
    (row_number() OVER (PARTITION BY entity, record_key ORDER BY action DESC))::INT AS step,
    '/' || entity || 's/' || target_id || '/' || action || '.json' AS endpoint,
    if(action = 'cancel', 'customer', NULL) AS reason,
    endpoint IN (SELECT r.endpoint FROM api_replies r) AS already_sent
FROM (
    SELECT 'gift_card', gift_code, 'disable' FROM gift_vouchers WHERE status IN (3, 6)
    UNION
    SELECT 'order', name, 'close' FROM order_headers JOIN stream_order_status USING (order_id)
    WHERE closed_at IS NOT NULL
    UNION
    SELECT 'order', name, 'cancel' FROM order_headers WHERE cancelled_at IS NOT NULL
) due(entity, record_key, action) JOIN record_target_ids USING (entity, record_key)
