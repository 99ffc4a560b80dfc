WITH labels AS {{code_labels}}, places AS {{dim_location_build}}
SELECT trip_id, pickup_datetime, total_amount, vendor.name AS vendor_name,
       payment.name AS payment_type_name, payment.category AS payment_category,
       rate.name AS rate_code_name, rate.id IN (2, 3) AS is_airport_rate, kind.name AS trip_type_name,
       origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
       time_period, is_holiday
FROM {{fact_trips_build}}
JOIN {{dim_time_build}} ON datetime = pickup_datetime
LEFT JOIN labels AS vendor ON vendor.dimension = 'vendor' AND vendor.id = vendor_key
LEFT JOIN labels AS payment ON payment.dimension = 'payment_type' AND payment.id = payment_type_key
LEFT JOIN labels AS rate ON rate.dimension = 'rate_code' AND rate.id = rate_code_key
LEFT JOIN labels AS kind ON kind.dimension = 'trip_type' AND kind.id = trip_type_key
LEFT JOIN places AS origin ON origin.location_key = pickup_location_key
LEFT JOIN places AS destination ON destination.location_key = dropoff_location_key
