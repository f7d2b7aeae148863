-- uses: gift_card_documents_summary, record_target_ids
SELECT original_code, code AS sent_code, initial_value, (initial_value >= 0) IS TRUE AS delivered,
    delivered AND disabled_at IS NOT NULL AS disabled
FROM gift_card_documents_summary
WHERE original_code NOT IN (SELECT record_key FROM record_target_ids WHERE entity = 'gift_card')
