-- uses: current_attributes
WITH entities AS (
    SELECT entity_type_id, entity_id, map(list(attribute_id), list(text_value)) AS v,
        max(parent_id) FILTER (attribute_id = 25) AS owner_id
    FROM current_attributes GROUP BY ALL
)
SELECT s.entity_id AS address_id, r.lookup_id AS region_id, a.entity_id AS account_id,
    lower(trim(a.email, ' ')) AS email, trim(n.v[5], ' ') AS first_name,
    trim(n.v[7], ' ') AS last_name, coalesce(s.v[24], '') AS company,
    coalesce(s.v[25], '') AS street, trim(s.v[26], ' ') AS city, r.code AS province,
    s.v[27] AS country_code, trim(s.v[30], ' ') AS zip, s.v[31] AS phone
FROM entities s
JOIN customer_accounts a ON a.entity_id = s.owner_id
JOIN entities n ON n.entity_type_id = 1 AND n.entity_id = a.entity_id
JOIN shop_lookups r
    ON r.kind = 'region' AND lower(rtrim(r.default_name, ' ')) = lower(rtrim(s.v[28], ' '))
WHERE s.entity_type_id = 2
    AND list_has_all(map_keys(s.v), [24, 25, 26, 27, 28, 30, 31])
    AND list_has_all(map_keys(n.v), [5, 7])
    AND lower(rtrim(s.v[27], ' ')) IN (
        SELECT lower(rtrim(code, ' ')) FROM shop_lookups WHERE kind = 'country')
