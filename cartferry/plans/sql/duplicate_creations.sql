-- uses: parsed_replies, record_target_ids
SELECT entity, record_key, new_id AS surplus_id, target_id AS kept_id,
    min(received_at) AS created_at, 1 + count(*) OVER (PARTITION BY entity, record_key) AS copies
FROM parsed_replies JOIN record_target_ids USING (entity, record_key)
WHERE step = 0 AND new_id != target_id
GROUP BY entity, record_key, new_id, target_id
