-- What the Z-ordered fact holds per pair of location keys, whatever its files are.
SELECT pickup_location_key, dropoff_location_key,
       list_sum([(coalesce(pickup_location_key, 0) >> b & 1) * 4 ** b
                 + (coalesce(dropoff_location_key, 0) >> b & 1) * 2 * 4 ** b
                 FOR b IN range(16)])::BIGINT AS z_value,
       count(*) AS trip_count, fsum(total_amount) AS total_amount
FROM {{fact_trips_build}}
GROUP BY 1, 2, 3
