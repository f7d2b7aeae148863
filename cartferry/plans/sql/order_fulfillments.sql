WITH named AS (
    SELECT DISTINCT order_id, t.track_number AS tracking_number,
        CASE WHEN contains(lower(t.title), 'fedex') THEN 'FedEx'
            WHEN lower(t.carrier_code) IN ('ups', 'usps') THEN upper(t.carrier_code) END AS carrier
    FROM (
        SELECT order_id, unnest(if(len(tracks) > 0, tracks, [NULL])) AS t FROM order_activity
        WHERE kind = 'shipment' AND order_id IN (SELECT entity_id FROM shop_orders)
    )
)
SELECT order_id, 'success' AS status,
    coalesce(carrier, if(
        regexp_full_match(tracking_number, '0|[1-9][0-9]{0,14}'), 'FedEx', 'House Courier'
    )) AS tracking_company,
    tracking_number, carrier IS NULL AS inferred
FROM named
