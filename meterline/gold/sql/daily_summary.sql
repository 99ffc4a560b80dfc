-- Valid trips and their means per pickup date.
SELECT trip_date, count(*) AS trip_count,
       round(favg(tripDistance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_distance,
       round(favg(totalAmount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_amount,
       round(favg(round(seconds / 60, 2))::DECIMAL(18, 9), 2)::DOUBLE AS avg_duration_minutes
FROM {{valid_trips}}
GROUP BY trip_date
