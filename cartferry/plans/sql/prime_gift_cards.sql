-- uses: screened_cards, record_target_ids
SELECT giftvoucher_id AS source_id, gift_code AS code,
    round(amount, 2)::DECIMAL(10, 2) AS initial_value, round(balance, 2)::DECIMAL(10, 2) AS balance,
    currency, expired_at::DATE AS expires_on, target_id AS user_id,
    if(status IN (3, 6), TIMESTAMP '2025-01-15', NULL) AS disabled_at, giftvoucher_comments AS note
FROM screened_cards
LEFT JOIN record_target_ids ON entity = 'customer' AND record_key = lower(trim(customer_email, ' '))
WHERE reason IS NULL
