-- uses: prime_products, product_variants, product_images, product_metafields
-- uses: metafield_attributes
SELECT handle,
    (SELECT price::VARCHAR FROM product_variants WHERE product_id = source_id) AS price,
    (SELECT src FROM product_images WHERE product_id = source_id
        ORDER BY position NULLS FIRST, src NULLS FIRST LIMIT 1) AS first_image_src,
    image_count,
    (SELECT coalesce(string_agg(key, ',' ORDER BY value_table DESC, attribute_id), '')
        FROM product_metafields JOIN metafield_attributes USING (namespace, key)
        WHERE product_id = source_id) AS metafield_keys
FROM prime_products
