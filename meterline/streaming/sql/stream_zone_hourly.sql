SELECT pickup_zone_id AS zone_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, fsum(totalAmount) AS revenue
FROM (SELECT *, date_trunc('hour', lpepPickupDatetime) AS window_start FROM {{valid_messages}})
WHERE received_at >= lpepPickupDatetime AND received_at < window_start + INTERVAL 3 HOUR
GROUP BY ALL
