-- Compares all emails of a phone in pairs. DuckDB's levenshtein counts bytes, so it only narrows
-- the search; two emails are one edit apart if they agree before and after some position.
-- uses: billing_phones, buyer_order_counts
WITH near AS (
    SELECT a.email AS email_a, b.email AS email_b, min(phone) AS phone
    FROM billing_phones a JOIN billing_phones b USING (phone)
    WHERE a.email < b.email AND levenshtein(a.email, b.email) <= 4 GROUP BY ALL
)
SELECT near.*, a.order_count AS orders_a, b.order_count AS orders_b
FROM near
JOIN buyer_order_counts a ON a.email = email_a
JOIN buyer_order_counts b ON b.email = email_b
WHERE list_bool_or(list_transform(range(length(email_a) + 1), lambda i:
    left(email_a, i) = left(email_b, i) AND (
        email_a[i + 2:] IN (email_b[i + 1:], email_b[i + 2:]) OR email_a[i + 1:] = email_b[i + 2:])
))
