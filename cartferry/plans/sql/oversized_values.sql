-- uses: order_comments
SELECT source_table, entity_id AS source_id, m[1] AS field, m[2]::BIGINT AS actual_size,
    m[3]::BIGINT AS max_size
FROM (
    SELECT 'order_addresses' AS source_table, entity_id, unnest([
        ('firstname', length(firstname), 255), ('lastname', length(lastname), 255),
        ('company', length(company), 255), ('city', length(city), 255),
        ('postcode', length(postcode), 255), ('telephone', length(telephone), 255),
        ('region_name', length(region_name), 50), ('country_id', length(country_id), 2),
        ('address1', length(split_part(street, chr(10), 1)), 255),
        ('address2', length(split_part(street, chr(10), 2)), 255)
    ]) AS m
    FROM order_addresses
    UNION ALL
    SELECT 'shop_orders', entity_id, unnest([
        ('increment_id', length(increment_id), 25), ('coupon_code', length(coupon_code), 255),
        ('shipping_method', length(shipping_method), 100),
        ('gift_message', strlen(gift_message), 65535), ('comments', strlen(comments), 65535)
    ])
    FROM shop_orders LEFT JOIN order_comments ON order_id = entity_id
) WHERE actual_size > max_size
