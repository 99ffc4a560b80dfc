WITH RECURSIVE dense AS (
    SELECT floor(pickupLongitude * 500)::BIGINT AS x, floor(pickupLatitude * 500)::BIGINT AS y,
           count(*) AS trip_count
    FROM {{valid_trips}}
    WHERE pickupLongitude <> 0 AND pickupLatitude <> 0
    GROUP BY x, y
    QUALIFY count(*) >= 2 * avg(count(*)) OVER ()
), reached(x, y, origin) AS (
    SELECT x, y, [x, y] FROM dense
    UNION
    SELECT dense.x, dense.y, origin
    FROM reached JOIN dense ON dense.x BETWEEN reached.x - 1 AND reached.x + 1
                           AND dense.y BETWEEN reached.y - 1 AND reached.y + 1
)
SELECT x AS cell_x, y AS cell_y, trip_count, lowest[1] AS hotspot_x, lowest[2] AS hotspot_y,
       count(*) OVER (PARTITION BY lowest) AS hotspot_cells,
       sum(trip_count) OVER (PARTITION BY lowest)::BIGINT AS hotspot_trips
FROM dense JOIN (SELECT x, y, min(origin) AS lowest FROM reached GROUP BY ALL) USING (x, y)
