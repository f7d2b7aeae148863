-- uses: migrating_orders, customer_addresses
WITH found AS (
    SELECT DISTINCT order_id, a.* EXCLUDE (email, is_default, clean_phone)
    FROM (
        SELECT entity_id AS order_id, email, unnest(['billing', 'shipping']) AS origin,
            unnest([billing_address_id, shipping_address_id]) AS source_id
        FROM migrating_orders
    ) o JOIN customer_addresses a
        ON a.email = o.email AND a.origin = o.origin AND a.source_id = o.source_id
), slotted AS (
    SELECT *, if(bool_or(origin = 'shipping') OVER (PARTITION BY order_id),
        [origin], ['billing', 'shipping']) AS slots
    FROM found
)
SELECT order_id, unnest(slots) AS slot, source_id, ('billing' IN slots)::INT AS is_billing,
    ('shipping' IN slots)::INT AS is_shipping, * EXCLUDE (order_id, origin, source_id, slots)
FROM slotted
