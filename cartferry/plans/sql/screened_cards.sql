-- Every voucher, once per creation amount, with the reason, if any, to leave it out.
-- uses: voucher_history
SELECT *,
    CASE WHEN action_code IS NULL THEN 'never_created'
        WHEN gift_code IS NULL THEN 'no_key'
        WHEN count(action_code) OVER (PARTITION BY lower(rtrim(gift_code, ' '))) > 1
            THEN 'repeated_key'
    END AS reason
FROM gift_vouchers LEFT JOIN (
    SELECT DISTINCT giftvoucher_id, action_code, amount FROM voucher_history WHERE action_code = 1
) USING (giftvoucher_id)
