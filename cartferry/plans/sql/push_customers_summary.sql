-- uses: customer_documents_summary, badly_phoned_addresses, record_target_ids
SELECT email, 1 + refused::INT AS attempts, refused::INT AS errors_logged,
    if(refused AND phone != '', '', phone) AS sent_phone, address_count
FROM (
    SELECT *, email IN (SELECT email FROM badly_phoned_addresses) AS refused
    FROM customer_documents_summary
)
WHERE email NOT IN (SELECT record_key FROM record_target_ids WHERE entity = 'customer')
