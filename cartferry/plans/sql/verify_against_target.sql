-- uses: expected_records, record_target_ids
WITH pairs AS (
    SELECT entity, record_key, target_id, e AS ours, t AS theirs
    FROM record_target_ids
    JOIN target_records t USING (entity, target_id)
    JOIN expected_records e USING (entity, record_key)
)
SELECT entity, record_key, target_id, 'key' AS finding, ours.natural_key AS expected,
    theirs.natural_key AS found
FROM pairs WHERE lower(trim(expected, ' ')) IS DISTINCT FROM lower(trim(found, ' '))
UNION ALL
SELECT entity, record_key, target_id, 'amount', ours.amount::VARCHAR, theirs.amount::VARCHAR
FROM pairs WHERE entity != 'customer' AND ours.amount IS DISTINCT FROM theirs.amount
UNION ALL
SELECT entity, record_key, target_id, 'lines', ours.line_count::VARCHAR, theirs.line_count::VARCHAR
FROM pairs WHERE entity = 'order' AND ours.line_count IS DISTINCT FROM theirs.line_count
UNION ALL
SELECT entity, record_key, target_id, 'voided', ours.voided::VARCHAR, theirs.voided::VARCHAR
FROM pairs WHERE entity IN ('order', 'gift_card') AND ours.voided IS DISTINCT FROM theirs.voided
UNION ALL
SELECT entity, record_key, target_id, 'missing', NULL, NULL
FROM record_target_ids ANTI JOIN target_records USING (entity, target_id)
UNION ALL
SELECT entity, coalesce(natural_key, ''), target_id, 'unrecorded', NULL, NULL
FROM target_records ANTI JOIN record_target_ids USING (entity, target_id)
