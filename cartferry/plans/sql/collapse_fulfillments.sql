-- uses: order_fulfillments
WITH per_order AS (
    SELECT order_id, count(*) AS track_count,
        list(tracking_number ORDER BY tracking_number NULLS LAST) AS numbers,
        first(tracking_company ORDER BY tracking_number NULLS LAST, tracking_company) AS company
    FROM order_fulfillments GROUP BY order_id
)
SELECT order_id, 'success' AS status, company AS tracking_company,
    if(track_count = 1, numbers[1], NULL) AS tracking_number,
    if(track_count = 1, NULL, array_to_string(list_filter(numbers, lambda n: n != ''), ','))
        AS tracking_numbers,
    track_count, if(company = 'House Courier', 'https://track.shop.example', '') AS tracking_url,
    1001::BIGINT AS location_id
FROM per_order
