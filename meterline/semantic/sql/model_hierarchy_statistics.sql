WITH members AS (
    SELECT 'calendar' AS hierarchy, level, trip_count FROM {{gold_calendar_rollup}}
    UNION ALL SELECT role, level, trip_count FROM {{gold_geography_rollup}}
)
SELECT hierarchy, level, count(*) AS members,
       min(trip_count) AS min_trips, max(trip_count) AS max_trips,
       max(trip_count) / (SELECT count(*) FROM {{valid_trips}}) AS heaviest_share
FROM members
WHERE level <> 'all'
GROUP BY hierarchy, level
