-- uses: voucher_history
WITH explained AS (
    SELECT giftvoucher_id, coalesce(max(cents) FILTER (action_code = 1), 0)
        + coalesce(sum(CASE action_code WHEN 5 THEN -cents WHEN 6 THEN cents END), 0) AS expected
    FROM (SELECT *, round(coalesce(amount, 0), 2) AS cents FROM voucher_history)
    GROUP BY giftvoucher_id
), cards AS (
    SELECT coalesce(currency, '') AS currency, round(coalesce(balance, 0), 2) AS owed,
        CASE WHEN status IN (3, 6) THEN 'disabled' WHEN expired_at < '2025-01-15' THEN 'expired'
            WHEN owed <= 0 THEN 'empty' ELSE 'open' END AS state,
        owed - coalesce(expected, 0) AS gap
    FROM gift_vouchers LEFT JOIN explained USING (giftvoucher_id)
)
SELECT currency, state, count(*) AS cards, sum(owed)::DECIMAL(20, 2) AS balance_total,
    sum(if(owed = 0, 0.01, owed))::DECIMAL(20, 2) AS reissue_total,
    count(*) FILTER (gap != 0) AS unexplained_cards, sum(gap)::DECIMAL(20, 2) AS unexplained_total
FROM cards GROUP BY currency, state
