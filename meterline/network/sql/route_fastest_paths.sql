WITH RECURSIVE legs AS (
    SELECT pickup_zone_id AS a, dropoff_zone_id AS b,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS seconds
    FROM {{valid_trips}}
    WHERE a <> b AND a IN (SELECT LocationID FROM taxi_zones) AND b IN (SELECT LocationID FROM taxi_zones)
    GROUP BY a, b HAVING count(*) >= 3
), paths(a, b, best) USING KEY (a, b) AS (
    SELECT a, b, [seconds, 1] FROM legs
    UNION ALL
    SELECT offer.*
    FROM (
        SELECT paths.a, legs.b, min([best[1] + seconds, best[2] + 1]) AS best
        FROM paths JOIN legs ON legs.a = paths.b AND legs.b <> paths.a GROUP BY ALL
    ) AS offer
    LEFT JOIN recurring.paths AS known USING (a, b)
    WHERE known.best IS NULL OR offer.best < known.best
)
SELECT a AS from_zone_id, b AS to_zone_id, best[1] AS total_seconds, best[2]::INTEGER AS leg_count,
       seconds AS direct_seconds
FROM paths LEFT JOIN legs USING (a, b)
