-- uses: parsed_replies
SELECT entity, record_key, new_id AS target_id, reply_id, attempt, received_at AS recorded_at
FROM parsed_replies WHERE step = 0 AND new_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, record_key ORDER BY reply_id DESC) = 1
