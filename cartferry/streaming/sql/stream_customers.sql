-- uses: buyers, grouped_orders, opted_out_emails
SELECT email, b.tax_exempt, (email NOT IN (FROM opted_out_emails))::INT AS accepts_marketing,
    count(*) AS order_count, min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM buyers b JOIN grouped_orders USING (email) GROUP BY email, b.tax_exempt
