-- uses: expected_records, record_target_ids, parsed_replies
WITH pending AS (
    FROM expected_records ANTI JOIN record_target_ids USING (entity, record_key)
), pairs AS (
    SELECT p.entity, record_key, target_id,
        count(*) OVER (PARTITION BY p.entity, target_id) > 1 OR EXISTS (
            FROM record_target_ids l WHERE l.entity = p.entity AND l.target_id = t.target_id
        ) AS claimed
    FROM pending p JOIN target_records t ON t.entity = p.entity
        AND lower(trim(t.natural_key, ' ')) = nullif(lower(trim(p.natural_key, ' ')), '')
), refused_as_taken AS (
    SELECT DISTINCT entity, record_key, true AS taken
    FROM parsed_replies, unnest(['email', 'handle', 'code', 'name']) members(member)
    WHERE step = 0 AND json_type(errors -> member) = 'ARRAY'
        AND list_contains(errors -> member ->> '$[*]', 'has already been taken')
)
SELECT entity, record_key, coalesce(bool_or(taken), false) AS taken,
    count(pairs.target_id) AS match_count,
    CASE WHEN match_count = 0 THEN 'not_found' WHEN match_count > 1 THEN 'ambiguous'
        WHEN bool_or(claimed) THEN 'claimed' ELSE 'adopted' END AS outcome,
    if(outcome = 'adopted', min(pairs.target_id), NULL) AS target_id
FROM pending
LEFT JOIN pairs USING (entity, record_key)
LEFT JOIN refused_as_taken USING (entity, record_key)
WHERE taken OR pairs.target_id IS NOT NULL
GROUP BY entity, record_key
