-- Every non-empty email and its number of orders.
-- uses: grouped_orders
SELECT email, count(*) AS order_count FROM grouped_orders WHERE email != '' GROUP BY email
