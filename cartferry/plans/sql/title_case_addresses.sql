WITH texts AS (
    SELECT entity_id, list_transform([city, street], lambda t: array_to_string(
        list_transform(range(1, length(t) + 1), lambda i: CASE
            WHEN NOT regexp_matches(t[i], '[\p{Lu}\p{Ll}\p{Lt}]') THEN t[i]
            WHEN i > 1 AND regexp_matches(t[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(t[i])
            ELSE upper(t[i])
        END), '')) AS recased
    FROM order_addresses
)
SELECT entity_id AS address_id, recased[1] AS city, recased[2] AS street FROM texts
