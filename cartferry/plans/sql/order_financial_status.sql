-- uses: order_headers, money_movements, stream_order_status
SELECT order_id, invoice_status, refunds::DECIMAL(20, 2) AS refund_total,
    CASE sign(refunds - total_price) WHEN 0 THEN 'refunded' WHEN -1 THEN 'partially_refunded'
        ELSE invoice_status END AS financial_status,
    CASE WHEN first_gateway = '' THEN 'manual' WHEN first_gateway > '' THEN 'checkout' ELSE '' END
        AS processing_method
FROM order_headers
LEFT JOIN stream_order_status USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(amount) FILTER (kind = 'refund') AS refunds, min(gateway) AS first_gateway
    FROM money_movements GROUP BY order_id
) USING (order_id)
