-- Every trip row with its two zone ids and its duration in whole seconds.
SELECT *,
       TRY_CAST(regexp_extract(puLocationId, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS pickup_zone_id,
       TRY_CAST(regexp_extract(doLocationId, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS dropoff_zone_id,
       date_diff('second', date_trunc('second', lpepPickupDatetime),
                 date_trunc('second', lpepDropoffDatetime)) AS seconds
FROM green_trips
