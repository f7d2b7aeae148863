-- The newest row of each attribute in the default store.
SELECT * FROM attribute_values WHERE store_id = 0
QUALIFY value_id = max(value_id) OVER (PARTITION BY entity_type_id, entity_id, attribute_id)
