-- Walks from every email that is the smallest on each of its contacts, as a group's smallest is.
-- uses: billing_phones, grouped_orders, buyer_order_counts
WITH RECURSIVE contacts AS (
    SELECT email, min(email) OVER (PARTITION BY phone, customer_id) AS hub
    FROM (
        FROM billing_phones UNION BY NAME
        SELECT email, customer_id FROM grouped_orders WHERE email != '' AND customer_id IS NOT NULL
    )
), links AS (
    SELECT unnest([email, hub]) AS here, unnest([hub, email]) AS there FROM contacts
), reached(origin, email) AS (
    SELECT email, email FROM buyer_order_counts
    WHERE email NOT IN (SELECT email FROM contacts WHERE hub < email)
    UNION SELECT origin, there FROM reached JOIN links ON here = email
)
SELECT email, group_email, count(*) OVER together AS group_size,
    (sum(order_count) OVER together)::BIGINT AS group_orders
FROM (SELECT email, min(origin) AS group_email FROM reached GROUP BY email)
JOIN buyer_order_counts USING (email)
WINDOW together AS (PARTITION BY group_email)
