-- uses: follow_up_actions, error_log
SELECT entity, record_key, action, endpoint,
    (SELECT count(DISTINCT reply_id) FROM api_replies r WHERE r.endpoint = due.endpoint)
        AS earlier_attempts
FROM follow_up_actions due
WHERE endpoint NOT IN (SELECT endpoint FROM api_replies ANTI JOIN error_log USING (reply_id))
