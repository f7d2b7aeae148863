-- The orders of customers who have a default address.
-- uses: grouped_orders, buyers, default_addresses
FROM grouped_orders
WHERE email IN (SELECT email FROM buyers INTERSECT SELECT email FROM default_addresses)
