-- uses: parsed_replies
SELECT entity, record_key,
    first(new_id ORDER BY new_id IS NULL, reply_id DESC) AS target_id,
    count(new_id) AS successes, count(*) - count(new_id) AS failures,
    max(received_at) AS last_reply_at
FROM parsed_replies WHERE step = 0 GROUP BY entity, record_key
