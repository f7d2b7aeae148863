-- Each reply once, with its bodies as JSON objects and what the response says.
WITH bodies AS (
    SELECT DISTINCT *,
        if(json_type(try_cast(response_body AS JSON)) = 'OBJECT', response_body, NULL)::JSON
            AS response,
        if(json_type(try_cast(request_body AS JSON)) = 'OBJECT', request_body, NULL)::JSON
            AS request
    FROM api_replies
)
SELECT *, response -> '$.errors' AS errors,
    CASE WHEN json_type(response, '/' || entity || '/id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(response, '/' || entity || '/id') AS BIGINT)
    END AS new_id,
    CASE json_type(errors)
        WHEN 'VARCHAR' THEN (errors ->> '$') != ''
        WHEN 'ARRAY' THEN json_array_length(errors) > 0
        WHEN 'OBJECT' THEN len(json_keys(errors)) > 0
        ELSE false
    END AS refused
FROM bodies
