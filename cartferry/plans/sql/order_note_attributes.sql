-- uses: order_comments
WITH earliest AS (
    FROM (SELECT entity_id, unnest(schedules, recursive := true) FROM shop_orders)
    QUALIFY row_number() OVER (
        PARTITION BY entity_id
        ORDER BY target_ship_date NULLS LAST, desired_delivery_date NULLS LAST) = 1
), listed AS (
    SELECT entity_id, unnest([1, 2, 3]) AS place,
        unnest(['Legacy Comments', 'Desired Delivery Date', 'Target Ship Date']) AS name,
        unnest([comments, desired_delivery_date::VARCHAR, target_ship_date::VARCHAR]) AS value
    FROM shop_orders
    LEFT JOIN earliest USING (entity_id) LEFT JOIN order_comments ON order_id = entity_id
)
SELECT entity_id AS order_id, name,
    (row_number() OVER (PARTITION BY entity_id ORDER BY place))::INT AS position, value
FROM listed WHERE value != ''
