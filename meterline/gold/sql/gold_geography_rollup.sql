SELECT role,
       CASE grouping(Borough, LocationID) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       Borough AS borough, LocationID AS location_id, Zone AS zone,
       count(*) AS trip_count, fsum(tripDistance) AS distance, fsum(totalAmount) AS revenue
FROM (
    SELECT *, unnest(['pickup', 'dropoff']) AS role, unnest([pickup_zone_id, dropoff_zone_id]) AS zone_id
    FROM {{valid_trips}}
)
LEFT JOIN taxi_zones ON LocationID = zone_id
GROUP BY role, ROLLUP (Borough, (LocationID, Zone))
