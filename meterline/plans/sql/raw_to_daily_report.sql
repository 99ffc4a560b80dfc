SELECT *
FROM {{daily_summary}}
JOIN (
    SELECT trip_date,
           count(*) FILTER (pickup_zone_id IN (SELECT LocationID FROM {{zone_records}})) AS located_trips
    FROM {{valid_trips}} GROUP BY trip_date
) USING (trip_date)
