-- Each phone that occurs anywhere, in the target's form.
WITH phones AS (
    SELECT coalesce(telephone, '') AS typed FROM order_addresses
    UNION SELECT text_value FROM attribute_values WHERE attribute_id = 31
), parted AS (
    SELECT typed, regexp_split_to_array(lower(typed), 'ext[:.]?|x|;') AS parts,
        if(len(parts) > 1, trim(parts[1], ' '), parts[1]) AS head,
        if(len(parts) > 1, trim(parts[-1], ' '), '') AS tail,
        regexp_replace(head, '[^0-9]', '', 'g') AS digits,
        if(length(digits) = 10, digits, head) AS bare
    FROM phones
), screened AS (
    SELECT typed,
        strlen(bare) = 5 OR bare IN (
            '8888888888', '888 888 888', '5555555555', '0000000000', '--', 'tbd', 'n/a', 'na',
            '1111111', '111111111', '2222222'
        ) AS placeholder,
        if(placeholder, '', bare) AS number, if(placeholder, '', tail) AS phone_ext
    FROM parted
)
SELECT typed, phone_ext,
    if(strlen(number) = 10, number[1:3] || '-' || number[4:6] || '-' || number[7:], number)
        || if(phone_ext = '', '', ';ext=' || phone_ext) AS clean_phone
FROM screened
