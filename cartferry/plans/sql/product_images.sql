SELECT DISTINCT entity_id AS product_id, image_position AS position,
    'https://img.shop.example/media/catalog/product' || file_path AS src
FROM (SELECT entity_id, unnest(gallery, recursive := true) FROM catalog_products)
WHERE store_id = 0 AND disabled = 0
