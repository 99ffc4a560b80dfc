SELECT Borough AS borough, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, fsum(totalAmount) AS revenue, favg(tripDistance) AS avg_distance
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, lpepPickupDatetime)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{valid_messages}}
)
LEFT JOIN taxi_zones ON LocationID = pickup_zone_id
GROUP BY ALL
