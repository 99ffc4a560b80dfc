SELECT vendorID AS vendor_key, count(*) AS trip_count,
       round(favg(tripDistance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_distance
FROM {{valid_trips}}
GROUP BY 1
ORDER BY 2 DESC
