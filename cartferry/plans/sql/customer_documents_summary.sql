-- uses: buyers, customer_addresses
SELECT email, max(phone) FILTER (is_default = 1) AS phone,
    count(DISTINCT (is_default, list_transform(
        [first_name, last_name, company, address1, address2, city, province, country_code, zip,
            phone],
        lambda field: lower(rtrim(field, ' '))
    ))) FILTER (origin IS NOT NULL) AS address_count,
    2::BIGINT AS metafield_count
FROM buyers LEFT JOIN customer_addresses USING (email) GROUP BY email
