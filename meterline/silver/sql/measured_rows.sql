-- The fact's columns for a relation `valid` of valid trips, whose column `carried` is passed on.
-- Going through text rounds a double's shortest decimal form, and not its binary value.
SELECT carried,
       strftime(lpepPickupDatetime, '%Y%m%d%H%M')::BIGINT AS pickup_time_key,
       strftime(lpepDropoffDatetime, '%Y%m%d%H%M')::BIGINT AS dropoff_time_key,
       origin.location_key AS pickup_location_key, destination.location_key AS dropoff_location_key,
       vendorID AS vendor_key, paymentType AS payment_type_key, rateCodeID AS rate_code_key,
       tripType AS trip_type_key, storeAndFwdFlag AS store_and_fwd_flag,
       passengerCount AS passenger_count, tripDistance AS trip_distance,
       (seconds / 60)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS trip_duration_minutes,
       round((tripDistance / (trip_duration_minutes / 60))::VARCHAR::DECIMAL(38, 22), 2)::DOUBLE
           AS speed_mph,
       fareAmount AS fare_amount, extra, mtaTax AS mta_tax,
       improvementSurcharge AS improvement_surcharge, tipAmount AS tip_amount,
       tollsAmount AS tolls_amount, ehailFee AS ehail_fee, totalAmount AS total_amount,
       round((totalAmount / tripDistance)::VARCHAR::DECIMAL(38, 22), 2)::DOUBLE AS cost_per_mile,
       round(IF(fareAmount > 0, tipAmount / fareAmount * 100, 0)::VARCHAR::DECIMAL(38, 22), 2)::DOUBLE
           AS tip_percentage,
       lpepPickupDatetime AS pickup_datetime, lpepDropoffDatetime AS dropoff_datetime
FROM valid
LEFT JOIN {{dim_location_build}} AS origin ON origin.location_id = pickup_zone_id
LEFT JOIN {{dim_location_build}} AS destination ON destination.location_id = dropoff_zone_id
