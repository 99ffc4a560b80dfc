-- The measured rows, numbered by `carried` and then in the fact's order.
SELECT row_number() OVER (
           ORDER BY carried, pickup_datetime, dropoff_datetime, pickup_location_key NULLS FIRST,
                    dropoff_location_key NULLS FIRST, vendor_key NULLS FIRST,
                    payment_type_key NULLS FIRST, rate_code_key NULLS FIRST,
                    trip_type_key NULLS FIRST, store_and_fwd_flag NULLS FIRST,
                    passenger_count NULLS FIRST, trip_distance, fare_amount NULLS FIRST,
                    extra NULLS FIRST, mta_tax NULLS FIRST, improvement_surcharge NULLS FIRST,
                    tip_amount NULLS FIRST, tolls_amount NULLS FIRST, ehail_fee NULLS FIRST,
                    total_amount) AS trip_id,
       *
FROM {{measured_rows}}
