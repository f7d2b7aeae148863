SELECT entity_id AS order_id,
    if(regexp_full_match(lower(title), 'us-(tx|ca|ny)-\*-rate 1'),
        upper(title[4:5]) || ' State Tax', title) AS title,
    try_cast(round(tax_percent * 0.01, 4) AS DECIMAL(6, 4)) AS rate,
    round(amount, 2)::DECIMAL(10, 2) AS price
FROM (SELECT entity_id, unnest(taxes, recursive := true) FROM shop_orders)
