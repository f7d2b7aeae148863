-- uses: prime_products, record_target_ids
SELECT handle, title, variant_count, image_count, metafield_count, variant_count > 0 AS delivered,
    (variant_count = 0)::INT AS errors_logged
FROM prime_products
WHERE handle NOT IN (SELECT record_key FROM record_target_ids WHERE entity = 'product')
