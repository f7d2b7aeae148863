-- uses: parsed_replies
SELECT reply_id, entity,
    if(json_type(sent) = 'VARCHAR', sent ->> '$', record_key) AS sent_key,
    if(refused, 'rejected', 'unreadable') AS failure,
    if(refused, errors::VARCHAR, response_body) AS message,
    request_body AS payload, received_at AS logged_at
FROM (
    SELECT *, json_extract(request, CASE entity
        WHEN 'customer' THEN '$.customer.email' WHEN 'product' THEN '$.product.handle'
        WHEN 'gift_card' THEN '$.gift_card.code' WHEN 'order' THEN '$.order.name' END) AS sent
    FROM parsed_replies WHERE refused OR response IS NULL
)
