SELECT entity_id AS order_id, shipping_method AS code,
    round(shipping_amount, 2)::DECIMAL(10, 2) AS price,
    CASE WHEN regexp_matches(shipping_description, '(?i)local') THEN 'HOUSE'
        WHEN regexp_matches(shipping_method, '(?i)flatrate') THEN 'FedEx'
        ELSE 'Other' END AS source,
    CASE WHEN regexp_matches(shipping_description, '(?i)free') THEN 'Free Shipping'
        WHEN regexp_matches(shipping_description, '(?i)099|local') THEN 'Local Delivery'
        WHEN regexp_matches(shipping_description, '(?i)veltmoor|in-store') THEN 'In-Store Pickup'
        WHEN regexp_full_match(shipping_description, ' *') THEN 'Standard Shipping'
        ELSE shipping_description END AS title
FROM shop_orders
