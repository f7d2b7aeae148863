-- uses: own_designs
SELECT item_id, design_no, 'Customization' AS name, 1 AS position, cart_params AS value
FROM own_designs WHERE cart_params != ''
UNION ALL
SELECT item_id, design_no, 'Custom Design Image', if(cart_params != '', 2, 1), design_params
FROM own_designs WHERE design_params != ''
