-- uses: prime_gift_cards
WITH padded AS (
    SELECT *, length(code) < 8 AS short,
        if(short, code || '-' || repeat('0', 7 - length(code)), code) AS new_code
    FROM prime_gift_cards
)
SELECT code AS original_code, new_code AS code,
    if(balance = 0, 0.01, balance)::DECIMAL(10, 2) AS initial_value, balance, currency, expires_on,
    user_id, disabled_at,
    'Initial Balance: ' || coalesce(p.initial_value::VARCHAR, 'None') || if(
        short,
        chr(10) || ' Original Code was ' || p.code || '. Had to add padding to make 8 chars.',
        ''
    ) AS note
FROM padded p QUALIFY count(*) OVER (PARTITION BY lower(rtrim(new_code, ' '))) = 1
