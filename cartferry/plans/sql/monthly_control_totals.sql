-- uses: order_headers, migrating_orders
WITH periods AS (
    SELECT *, unnest([coalesce(strftime(processed_at, '%Y-%m'), 'unknown'), 'all']) AS order_month,
        order_id IN (SELECT entity_id FROM migrating_orders) AS migrated,
        (SELECT sum(round(amount_refunded, 2)) FROM order_payments
            WHERE parent_id = order_id AND amount_refunded > 0) AS total_refunds
    FROM order_headers
)
SELECT order_month, migrated, count(*) AS order_count, count(DISTINCT email) AS customer_count,
    coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_price,
    coalesce(sum(total_tax), 0)::DECIMAL(20, 2) AS total_tax,
    coalesce(sum(total_discounts), 0)::DECIMAL(20, 2) AS total_discounts,
    coalesce(sum(total_refunds), 0)::DECIMAL(20, 2) AS total_refunds
FROM periods GROUP BY order_month, migrated
