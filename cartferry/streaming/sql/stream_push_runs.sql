-- uses: parsed_replies
WITH gaps AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY entity ORDER BY received_at) AS gap
    FROM parsed_replies
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY entity ORDER BY received_at) AS run
    FROM gaps
)
SELECT entity, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS requests,
    count(*) FILTER (step = 0 AND attempt > 1) AS retries, count(*) FILTER (step > 0) AS follow_ups
FROM numbered GROUP BY entity, run
