SELECT pickup_zone_id AS zone_id, lpepPickupDatetime AS pickup_datetime,
       lpepDropoffDatetime AS dropoff_datetime, mph,
       (mph - avg(mph) OVER same_zone) / stddev_samp(mph) OVER same_zone AS z_score
FROM (SELECT *, tripDistance * 3600 / seconds AS mph FROM {{valid_trips}})
WINDOW same_zone AS (PARTITION BY pickup_zone_id)
QUALIFY min(mph) OVER same_zone < max(mph) OVER same_zone AND abs(z_score) > 3
