WITH pickups AS (
    SELECT pickup_zone_id AS zone_id, lpepPickupDatetime AS pickup, totalAmount,
           lag(lpepPickupDatetime) OVER (PARTITION BY pickup_zone_id ORDER BY lpepPickupDatetime) AS earlier
    FROM {{valid_messages}} WHERE pickup_zone_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pickup > earlier + INTERVAL 15 MINUTE)
                  OVER (PARTITION BY zone_id ORDER BY pickup) AS session_no
    FROM pickups
)
SELECT zone_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count,
       fsum(totalAmount) AS revenue
FROM numbered
GROUP BY zone_id, session_no
