-- uses: money_movements
FROM money_movements WHERE NOT (kind = 'sale' AND amount = 0)
