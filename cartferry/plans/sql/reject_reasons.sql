-- uses: parsed_replies, record_target_ids
WITH by_field AS (
    SELECT *, unnest(map_entries(if(
        json_type(errors) = 'OBJECT', try_cast(errors AS MAP(VARCHAR, JSON)), MAP {'': errors}
    ))) AS member
    FROM parsed_replies WHERE step = 0
), messages AS (
    SELECT *, unnest(if(json_type(member.value) = 'ARRAY', member.value -> '$[*]', [member.value]))
        AS item
    FROM by_field
)
SELECT entity, member.key AS field, item ->> '$' AS message, count(DISTINCT m.reply_id) AS replies,
    count(DISTINCT record_key) AS records,
    count(DISTINCT record_key) FILTER (target_id IS NOT NULL) AS recovered_records,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM messages m LEFT JOIN record_target_ids USING (entity, record_key)
WHERE json_type(item) = 'VARCHAR' AND (item ->> '$') != ''
GROUP BY ALL
