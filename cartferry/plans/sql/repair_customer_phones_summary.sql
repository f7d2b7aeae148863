-- uses: parsed_replies
WITH refusals AS (
    SELECT reply_id, record_key, request ->> '$.customer.note' AS old_note,
        list_filter(
            [request ->> '$.customer.phone'] || (request ->> '$.customer.addresses[*].phone'),
            lambda phone: phone != ''
        ) AS phones
    FROM parsed_replies
    WHERE entity = 'customer' AND step = 0 AND attempt = 1
        AND json_type(request, '$.customer') = 'OBJECT'
        AND list_has_any(errors ->> '$.phone[*]', ['is invalid', 'has already been taken'])
)
SELECT reply_id, record_key AS email,
    array_to_string(list_filter(phones, lambda p, i: i = 1 OR p != phones[i - 1]), ', ')
        AS rescued_phones,
    concat_ws(', ', nullif(old_note, ''), nullif(rescued_phones, '')) AS note
FROM refusals
