SELECT Borough AS borough, time_period,
       row_number() OVER (PARTITION BY Borough, time_period
                          ORDER BY count(*) DESC, pickup_zone_id, dropoff_zone_id)::INTEGER AS route_rank,
       pickup_zone_id, dropoff_zone_id, count(*) AS trip_count, fsum(totalAmount) AS revenue
FROM {{valid_trips}} JOIN taxi_zones ON LocationID = pickup_zone_id
WHERE dropoff_zone_id IN (SELECT LocationID FROM taxi_zones)
GROUP BY Borough, time_period, pickup_zone_id, dropoff_zone_id
QUALIFY route_rank <= 5
