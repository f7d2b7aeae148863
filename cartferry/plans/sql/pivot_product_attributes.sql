-- uses: current_attributes
SELECT entity_id AS product_id,
    max(text_value) FILTER (attribute_id = 97) AS handle,
    max(text_value) FILTER (attribute_id = 71) AS title,
    max(int_value) FILTER (attribute_id = 96) AS status,
    max(int_value) FILTER (attribute_id = 102) AS visibility,
    max(int_value) FILTER (attribute_id = 122) AS tax_class,
    max(decimal_value) FILTER (attribute_id = 75) AS price,
    max(decimal_value) FILTER (attribute_id = 80) AS weight,
    array_to_string(
        list_filter([71, 72, 96, 97, 102], lambda id: id NOT IN list(attribute_id)), ','
    ) AS missing_required
FROM current_attributes WHERE entity_type_id = 4 GROUP BY entity_id
