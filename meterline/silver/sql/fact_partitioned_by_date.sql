SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
       fsum(total_amount) AS total_amount, min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id
FROM {{fact_trips_build}}
GROUP BY 1
