-- Every catalog product with its pivoted attributes and the reason, if any, to leave it out.
-- uses: pivot_product_attributes
SELECT *,
    CASE WHEN missing_required IS DISTINCT FROM '' THEN 'missing_attribute'
        WHEN handle IS NULL THEN 'no_key'
        WHEN count(*) OVER (PARTITION BY missing_required, lower(rtrim(handle, ' '))) > 1
            THEN 'repeated_key'
    END AS reason
FROM catalog_products LEFT JOIN pivot_product_attributes ON product_id = entity_id
