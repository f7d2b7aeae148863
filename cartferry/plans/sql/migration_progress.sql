-- uses: buyers, migrating_orders, screened_products, screened_cards, parsed_replies
WITH staged(entity, record_key) AS (
    SELECT 'customer', email FROM buyers
    UNION ALL SELECT 'order', increment_id FROM migrating_orders
    UNION ALL SELECT 'product', handle FROM screened_products WHERE reason IS NULL
    UNION ALL SELECT 'gift_card', gift_code FROM screened_cards WHERE reason IS NULL
), answered AS (
    SELECT entity, record_key, count(*) AS replies,
        CASE WHEN count(new_id) > 0 THEN 'delivered' WHEN bool_or(refused) THEN 'rejected'
            ELSE 'unanswered' END AS verdict
    FROM parsed_replies WHERE step = 0 GROUP BY ALL
)
SELECT entity, state, count(*) AS records, coalesce(sum(replies), 0)::BIGINT AS requests
FROM (
    SELECT entity, coalesce(verdict, 'unsent') AS state, replies
    FROM staged LEFT JOIN answered USING (entity, record_key)
    UNION ALL
    SELECT entity, 'stray', replies
    FROM answered ANTI JOIN staged USING (entity, record_key) WHERE verdict = 'delivered'
) GROUP BY ALL
