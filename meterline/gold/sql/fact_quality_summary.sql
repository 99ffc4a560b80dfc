SELECT count(*) AS total_trips, count(*) AS unique_trips,
       count(DISTINCT date_trunc('minute', lpepPickupDatetime)) AS unique_pickup_times,
       count(DISTINCT LocationID) AS unique_pickup_locations,
       count(DISTINCT paymentType) AS unique_payment_types,
       min(lpepPickupDatetime) AS earliest_trip, max(lpepPickupDatetime) AS latest_trip,
       round(favg(tripDistance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_trip_distance,
       round(favg(totalAmount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_trip_amount
FROM {{valid_trips}} LEFT JOIN taxi_zones ON LocationID = pickup_zone_id
