SELECT pickup_zone_id AS zone_id, count(*) AS trip_count, fsum(totalAmount) AS revenue,
       last(message_id ORDER BY received_at, message_id) AS last_message_id,
       max(received_at) AS last_received_at,
       last(totalAmount ORDER BY received_at, message_id) AS last_amount
FROM {{valid_messages}}
WHERE pickup_zone_id IS NOT NULL
GROUP BY 1
