-- Each street that occurs anywhere, as two address lines.
WITH streets AS (
    SELECT coalesce(street, '') AS street FROM order_addresses
    UNION SELECT coalesce(text_value, '') FROM attribute_values WHERE attribute_id = 25
), parts AS (
    SELECT street, split_part(street, chr(10), 1) AS one, split_part(street, chr(10), 2) AS two
    FROM streets
)
SELECT street, one AS address1,
    if(lower(rtrim(one, ' ')) = lower(rtrim(two, ' ')), '', two) AS address2
FROM parts
