-- uses: record_target_ids, dry_run_verdicts
SELECT entity, record_key, target_id AS old_id,
    CASE accepted WHEN true THEN 'recreated' WHEN false THEN 'refused' ELSE 'no_document' END
        AS outcome,
    coalesce(attempts, 0) AS attempts, if(accepted, v.follow_ups, '') AS follow_ups
FROM record_target_ids
ANTI JOIN target_records USING (entity, target_id)
LEFT JOIN dry_run_verdicts v USING (entity, record_key)
