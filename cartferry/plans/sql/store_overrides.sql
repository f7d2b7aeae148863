WITH winners AS (
    SELECT *, to_json([text_value, int_value::TEXT, decimal_value::TEXT])::TEXT AS value
    FROM attribute_values WHERE entity_type_id = 4
    QUALIFY value_id = max(value_id) OVER (PARTITION BY entity_id, attribute_id, store_id)
)
SELECT o.store_id, o.attribute_id, count(*) AS overrides,
    count(*) - count(d.value) AS without_default,
    count(*) FILTER (o.value = d.value) AS same_as_default,
    count(*) FILTER (o.value != d.value) AS differing
FROM winners o
LEFT JOIN winners d
    ON d.store_id = 0 AND d.entity_id = o.entity_id AND d.attribute_id = o.attribute_id
WHERE o.store_id != 0 GROUP BY ALL
