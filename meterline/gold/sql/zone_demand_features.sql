WITH hourly AS (
    SELECT pickup_zone_id AS zone_id, date_trunc('hour', lpepPickupDatetime) AS hour_start,
           count(*) AS trip_count
    FROM {{valid_trips}} WHERE pickup_zone_id IS NOT NULL GROUP BY 1, 2
), with_past AS (
    SELECT now.*, date_diff('hour', past.hour_start, now.hour_start) AS age, past.trip_count AS trips
    FROM hourly AS now
    JOIN hourly AS past ON past.zone_id = now.zone_id
        AND past.hour_start BETWEEN now.hour_start - INTERVAL 168 HOUR AND now.hour_start
)
SELECT zone_id, hour_start, trip_count,
       max(IF(age = 1, trips, 0)) AS lag_1h, max(IF(age = 24, trips, 0)) AS lag_24h,
       max(IF(age = 168, trips, 0)) AS lag_168h,
       sum(IF(age BETWEEN 1 AND 24, trips, 0)) / 24 AS mean_24h
FROM with_past
GROUP BY ALL
