WITH cells AS (
    SELECT 'green_trips.' || column_name AS name, value FROM {{categorical_cells}}
    UNION ALL SELECT unnest(['green_trips.puYear', 'green_trips.puMonth', 'green_trips.sourceFile']),
                     unnest([puYear::VARCHAR, puMonth::VARCHAR, sourceFile]) FROM green_trips
    UNION ALL SELECT 'taxi_zones.' || name, value
              FROM (SELECT COLUMNS(*)::VARCHAR FROM taxi_zones) UNPIVOT (value FOR name IN (*))
    UNION ALL SELECT 'zone_grants.' || name, value
              FROM (SELECT COLUMNS(*)::VARCHAR FROM zone_grants) UNPIVOT (value FOR name IN (*))
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, trim(value, ' ') AS member FROM cells)
    WHERE member <> ''
)
SELECT a.name AS from_column, b.name AS to_column, a.size AS from_values, b.size AS to_values,
       count(*) AS shared_values, count(*) / a.size AS match_share, count(*) = a.size AS is_included
FROM sets AS a JOIN sets AS b ON a.member = b.member AND a.name <> b.name
GROUP BY 1, 2, 3, 4
