-- uses: pivot_product_attributes
SELECT product_id, bool_or(c.entity_id IS NOT NULL) AS in_catalog, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    round(coalesce(sum(qty_ordered::DECIMAL(24, 4) * i.price), 0), 2)::DECIMAL(20, 2) AS revenue,
    count(c.sku) FILTER (i.sku IS DISTINCT FROM c.sku) AS sku_rewrites,
    count(title) FILTER (item_name IS DISTINCT FROM title) AS title_rewrites
FROM order_items i
LEFT JOIN catalog_products c ON c.entity_id = i.product_id
LEFT JOIN pivot_product_attributes USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
