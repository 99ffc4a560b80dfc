SELECT pickup_zone_id, dropoff_zone_id, lpepPickupDatetime AS pickup_datetime,
       fareAmount AS fare_amount, q1, q3,
       CASE WHEN fareAmount < q1 - 1.5 * (q3 - q1) - 0.000001 THEN 'low'
            WHEN fareAmount > q3 + 1.5 * (q3 - q1) + 0.000001 THEN 'high' END AS side
FROM (
    SELECT *, quantile_cont(fareAmount, 0.25) OVER route AS q1,
           quantile_cont(fareAmount, 0.75) OVER route AS q3
    FROM {{routed_trips}}
    WINDOW route AS (PARTITION BY pickup_zone_id, dropoff_zone_id)
)
WHERE side IS NOT NULL
