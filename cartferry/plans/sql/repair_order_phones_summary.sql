-- uses: parsed_replies
SELECT reply_id, record_key AS name,
    list_contains(errors ->> '$.order[*]', 'Phone is invalid') AS repaired,
    if(repaired, nullif(request ->> '$.order.phone', ''), NULL) AS original_phone,
    if(repaired, nullif(request ->> '$.order.billing_address.phone', ''), NULL) AS billing_phone,
    if(repaired AND (request -> '$.order.shipping_address.is_billing') IS DISTINCT FROM '1',
        nullif(request ->> '$.order.shipping_address.phone', ''), NULL) AS shipping_phone,
    (coalesce(json_array_length(request, '$.order.note_attributes'), 0)
        + list_count([original_phone, billing_phone, shipping_phone]))::INT AS note_attribute_count
FROM parsed_replies
WHERE entity = 'order' AND step = 0 AND attempt = 1
    AND json_type(errors, '$.order') = 'ARRAY' AND json_type(request, '$.order') = 'OBJECT'
