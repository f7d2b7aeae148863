-- uses: parsed_replies
SELECT f.reply_id, f.entity, f.record_key, r.reply_id AS retry_reply_id,
    (epoch_us(r.received_at) - epoch_us(f.received_at)) // 1000 AS wait_ms,
    CASE WHEN r.reply_id IS NULL THEN 'no_retry' WHEN r.new_id IS NULL THEN 'failed_again'
        ELSE 'recovered' END AS outcome
FROM parsed_replies f
LEFT JOIN (FROM parsed_replies WHERE step = 0 AND attempt = 2) r
    ON r.entity = f.entity AND r.record_key = f.record_key
    AND r.received_at BETWEEN f.received_at AND f.received_at + INTERVAL 10 MINUTE
WHERE f.step = 0 AND f.attempt = 1 AND f.refused AND f.entity IN ('customer', 'order')
QUALIFY row_number() OVER (PARTITION BY f.reply_id ORDER BY r.received_at, r.reply_id) = 1
