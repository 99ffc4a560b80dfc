-- Within rows that were equal, the new keys decide the order, and so who gets which id.
WITH merged AS {{dim_location_merge}}, valid AS (
    SELECT trips.*, [origin.location_key, destination.location_key] AS carried
    FROM {{valid_trips}} AS trips
    LEFT JOIN merged AS origin ON origin.location_id = pickup_zone_id
    LEFT JOIN merged AS destination ON destination.location_id = dropoff_zone_id
)
SELECT row_number() OVER (
           ORDER BY pickup_datetime, dropoff_datetime, fact.pickup_location_key NULLS FIRST,
                    fact.dropoff_location_key NULLS FIRST, vendor_key NULLS FIRST,
                    payment_type_key NULLS FIRST, rate_code_key NULLS FIRST,
                    trip_type_key NULLS FIRST, store_and_fwd_flag NULLS FIRST,
                    passenger_count NULLS FIRST, trip_distance, fare_amount NULLS FIRST,
                    extra NULLS FIRST, mta_tax NULLS FIRST, improvement_surcharge NULLS FIRST,
                    tip_amount NULLS FIRST, tolls_amount NULLS FIRST, ehail_fee NULLS FIRST,
                    total_amount, carried[1] NULLS FIRST, carried[2] NULLS FIRST) AS trip_id,
       pickup_datetime, dropoff_datetime, total_amount,
       carried[1] AS pickup_location_key, carried[2] AS dropoff_location_key,
       origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       carried IS DISTINCT FROM [fact.pickup_location_key, fact.dropoff_location_key] AS is_rekeyed
FROM {{measured_rows}} AS fact
LEFT JOIN merged AS origin ON origin.location_key = carried[1]
LEFT JOIN merged AS destination ON destination.location_key = carried[2]
