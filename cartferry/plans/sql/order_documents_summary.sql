-- uses: prime_orders, opted_out_emails, order_note_attributes
SELECT name, total_price::VARCHAR AS total_price,
    email NOT IN (FROM opted_out_emails) AS buyer_accepts_marketing, line_item_count,
    transaction_count, tax_line_count, discount_count AS discount_code_count,
    least(fulfillment_count, 1) AS fulfillment_count,
    (SELECT count(*) FROM order_note_attributes n WHERE n.order_id = o.order_id)
        AS note_attribute_count
FROM prime_orders o
