WITH located AS (
    SELECT *, floor(pickupLongitude * 200) AS x, floor(pickupLatitude * 200) AS y
    FROM {{zoned_trips}} WHERE pickupLongitude <> 0 AND pickupLatitude <> 0
), winners AS (
    SELECT x, y, LocationID AS zone_id, count(*) / sum(count(*)) OVER (PARTITION BY x, y) AS vote_share
    FROM located JOIN taxi_zones ON LocationID = pickup_zone_id
    GROUP BY x, y, LocationID
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY count(*) DESC, LocationID) = 1
)
SELECT vendorID, lpepPickupDatetime, pickupLongitude, pickupLatitude, zone_id, vote_share
FROM located LEFT JOIN winners USING (x, y)
WHERE puLocationId IS NULL
