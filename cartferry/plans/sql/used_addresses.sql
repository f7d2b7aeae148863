-- The address that each order with an email names for billing and for shipping.
-- uses: grouped_orders
SELECT email, origin, a.entity_id AS address_id, address_type,
    coalesce(trim(firstname, ' '), '') AS first_name,
    coalesce(trim(lastname, ' '), '') AS last_name,
    coalesce(company, '') AS company, coalesce(street, '') AS street,
    coalesce(trim(city, ' '), '') AS city, coalesce(region_name, '') AS province,
    coalesce(country_id, '') AS country_code, coalesce(trim(postcode, ' '), '') AS zip,
    coalesce(telephone, '') AS phone
FROM (
    SELECT email, unnest(['billing', 'shipping']) AS origin,
        unnest([billing_address_id, shipping_address_id]) AS named_id
    FROM grouped_orders WHERE email IS NOT NULL
) JOIN order_addresses a ON a.entity_id = named_id
