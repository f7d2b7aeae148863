-- Every order with its normal email and what its customer group makes of the buyer.
SELECT o.*, lower(trim(customer_email, ' ')) AS email,
    (lower(g.code) != 'internal: inventory') IS TRUE AS qualifies,
    contains(lower(g.code), 'non-profit')::INT AS tax_exempt
FROM shop_orders o
LEFT JOIN shop_lookups g ON g.kind = 'customer_group' AND g.lookup_id = o.customer_group_id
