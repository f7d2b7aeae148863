-- uses: current_attributes, pivot_product_attributes
SELECT product_id, trim(sku, ' ') AS sku, round(price, 2)::DECIMAL(10, 2) AS price,
    try_cast(round(weight, 3) AS DECIMAL(6, 3)) AS weight, 'lb' AS weight_unit,
    if(tax_class = 2, 1, 0) AS taxable, 1 AS requires_shipping, 'manual' AS fulfillment_service,
    'platform' AS inventory_management
FROM catalog_products JOIN pivot_product_attributes ON product_id = entity_id
WHERE product_id IN (
    SELECT entity_id FROM current_attributes WHERE entity_type_id = 4 AND attribute_id = 75)
