-- Each valid message of the feed once, with its zone ids and its duration in whole seconds.
SELECT DISTINCT *,
       TRY_CAST(regexp_extract(puLocationId, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS pickup_zone_id,
       TRY_CAST(regexp_extract(doLocationId, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS dropoff_zone_id,
       date_diff('second', date_trunc('second', lpepPickupDatetime),
                 date_trunc('second', lpepDropoffDatetime)) AS seconds
FROM trip_feed
WHERE seconds BETWEEN 1 AND 28799
  AND tripDistance > 0 AND tripDistance < 100
  AND totalAmount > 0 AND totalAmount < 1000
