-- uses: metafield_attributes
SELECT DISTINCT entity_id AS product_id, value_table, key, namespace,
    replace(text_value, '"', '''') AS value, 'string' AS value_type
FROM attribute_values JOIN metafield_attributes USING (attribute_id)
WHERE entity_type_id = 4 AND store_id = 0 AND value_table IN ('varchar', 'text')
    AND trim(text_value, ' ') != '' AND entity_id IN (SELECT entity_id FROM catalog_products)
