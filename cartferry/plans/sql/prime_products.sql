-- uses: current_attributes, screened_products, product_variants, product_images
-- uses: product_metafields
WITH texts AS (
    SELECT entity_id, map(list(attribute_id), list(text_value)) AS v
    FROM current_attributes WHERE entity_type_id = 4 GROUP BY entity_id
)
SELECT entity_id AS source_id, handle, trim(title, ' ') AS title, v[72] AS body_html,
    coalesce(v[82], '') AS metafields_global_title_tag,
    coalesce(v[84], '') AS metafields_global_description_tag, 'Example Shop' AS vendor,
    if(attribute_set_id = 9, 'Gift Box', 'Other') AS product_type,
    if(status = 1 AND visibility = 4, 1, 0) AS published, created_at AS published_at,
    'web' AS published_scope, 0 AS tax_exempt, trim(v[199], ' ') AS tags,
    (SELECT count(*) FROM product_variants c WHERE c.product_id = entity_id) AS variant_count,
    (SELECT count(*) FROM product_images c WHERE c.product_id = entity_id) AS image_count,
    (SELECT count(*) FROM product_metafields c WHERE c.product_id = entity_id) AS metafield_count
FROM screened_products JOIN texts USING (entity_id) WHERE reason IS NULL
