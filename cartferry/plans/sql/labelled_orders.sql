-- Every order that has an email, with the group label of its account.
SELECT lower(trim(customer_email, ' ')) AS email, created_at,
    if(upper(g.code) != 'NOT LOGGED IN', g.code, 'Direct: Consumer Online') AS label
FROM shop_orders o
LEFT JOIN customer_accounts a ON a.entity_id = o.customer_id
LEFT JOIN shop_lookups g ON g.kind = 'customer_group' AND g.lookup_id = a.group_id
WHERE customer_email IS NOT NULL
