-- uses: duplicate_creations, parsed_replies
WITH judged AS (
    SELECT d.entity, record_key, surplus_id, kept_id,
        CASE WHEN EXISTS (
                FROM parsed_replies r
                WHERE r.entity = d.entity AND step = 0 AND new_id = surplus_id
                    AND r.record_key != d.record_key) THEN 'shared'
            WHEN spare.target_id IS NULL OR d.entity = 'gift_card' AND spare.voided = 1 THEN 'gone'
            WHEN kept.target_id IS NULL THEN 'kept_missing'
            ELSE 'removed'
        END AS outcome
    FROM duplicate_creations d
    LEFT JOIN target_records spare ON spare.entity = d.entity AND spare.target_id = surplus_id
    LEFT JOIN target_records kept ON kept.entity = d.entity AND kept.target_id = kept_id
)
SELECT *, if(outcome = 'removed', if(entity = 'gift_card', 'post', 'delete'), NULL) AS method,
    '/' || entity || 's/' || surplus_id
        || CASE method WHEN 'post' THEN '/disable.json' WHEN 'delete' THEN '.json' END AS endpoint
FROM judged
