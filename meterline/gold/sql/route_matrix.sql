WITH routes AS (
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trip_count,
           quantile_cont(seconds, 0.5) AS median_seconds,
           favg(tripDistance) AS avg_distance, favg(totalAmount) AS avg_amount
    FROM {{routed_trips}} GROUP BY 1, 2
)
SELECT r.pickup_zone_id, r.dropoff_zone_id, r.trip_count,
       r.trip_count / sum(r.trip_count) OVER (PARTITION BY r.pickup_zone_id) AS origin_share,
       coalesce(back.trip_count, 0) AS return_trips, r.median_seconds, r.avg_distance, r.avg_amount
FROM routes AS r
LEFT JOIN routes AS back
    ON back.pickup_zone_id = r.dropoff_zone_id AND back.dropoff_zone_id = r.pickup_zone_id
