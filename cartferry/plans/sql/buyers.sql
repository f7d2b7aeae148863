-- Every email with a qualifying order, and the tax exemption of the first such order.
-- uses: grouped_orders
SELECT email, tax_exempt FROM grouped_orders
WHERE qualifies AND email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY entity_id) = 1
