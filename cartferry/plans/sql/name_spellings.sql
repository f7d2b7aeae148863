-- Each trimmed name that occurs anywhere, as it is recased in the four places where it may stand.
WITH names AS (
    SELECT coalesce(trim(unnest([firstname, lastname]), ' '), '') AS typed FROM order_addresses
    UNION SELECT trim(text_value, ' ') FROM attribute_values WHERE attribute_id IN (5, 7)
), judged AS (
    SELECT typed, upper(typed[1]) || lower(typed[2:]) AS recased,
        NOT regexp_matches(typed, '[ -]') AS plain,
        plain AND NOT regexp_matches(lower(typed), '^(mc|mac|o''|o`)') AS unprefixed
    FROM names
)
SELECT typed,
    if(plain AND strlen(typed) > 3, recased, typed) AS address_first,
    if(unprefixed AND strlen(typed) > 2, recased, typed) AS address_last,
    if(plain AND length(typed) > 3, recased, typed) AS customer_first,
    if(unprefixed AND length(typed) > 2, recased, typed) AS customer_last
FROM judged
