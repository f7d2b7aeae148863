-- uses: parsed_replies
SELECT entity, time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, count(*) AS replies,
    count(new_id) AS accepted, count(*) FILTER (new_id IS NULL AND refused) AS rejected,
    count(*) FILTER (new_id IS NULL AND NOT refused) AS unusable,
    count(*) FILTER (http_status = 429) AS throttled
FROM parsed_replies GROUP BY ALL
