-- Each order's own history comments as one text.
SELECT order_id, string_agg(comment_text, e'\r\n' ORDER BY activity_id) AS comments
FROM order_activity WHERE kind = 'history' AND lower(entity_name) = 'order' GROUP BY order_id
