-- uses: customer_addresses
WITH claims AS (
    SELECT clean_phone AS phone, email,
        row_number() OVER (PARTITION BY clean_phone ORDER BY email) AS phone_idx,
        count(*) AS address_rows
    FROM customer_addresses WHERE clean_phone != '' GROUP BY clean_phone, email
)
SELECT *, phone_idx = 1 AS keeps_phone,
    min(phone) FILTER (phone_idx > 1) OVER (PARTITION BY email) AS note
FROM claims
