WITH per_order AS (
    SELECT order_id, count(*) FILTER (kind = 'invoice') AS invoice_count,
        count(*) FILTER (kind = 'shipment') AS shipment_count,
        max(CASE invoice_state WHEN 2 THEN 1 WHEN 1 THEN 2 ELSE 3 END)
            FILTER (kind = 'invoice' AND invoice_state IS NOT NULL) AS worst,
        max(updated_at) FILTER (kind = 'invoice' AND invoice_state = 2) AS paid_at,
        max(updated_at) FILTER (kind = 'shipment') AS shipped_at
    FROM order_activity WHERE kind IN ('invoice', 'shipment') GROUP BY order_id
)
SELECT order_id, invoice_count, shipment_count,
    ['paid', 'pending', 'voided'][worst] AS invoice_status,
    if(paid_at IS NULL OR shipped_at IS NULL, NULL, greatest(paid_at, shipped_at)) AS closed_at
FROM per_order
