WITH dim_time AS {{dim_time_build}}, dim_location AS {{dim_location_build}},
fact_trips AS {{fact_trips_build}},
described AS (
    SELECT 'dim_time' AS table_name, *, row_number() OVER () AS position,
           (SELECT count(*) FROM dim_time) AS row_count
    FROM (DESCRIBE FROM dim_time)
    UNION ALL SELECT 'dim_location', *, row_number() OVER (), (SELECT count(*) FROM dim_location)
    FROM (DESCRIBE FROM dim_location)
    UNION ALL SELECT 'fact_trips', *, row_number() OVER (), (SELECT count(*) FROM fact_trips)
    FROM (DESCRIBE FROM fact_trips)
), counted AS (
    FROM (SELECT count(COLUMNS(*)) FROM dim_time) UNPIVOT (filled FOR column_name IN (*))
    UNION ALL FROM (SELECT count(COLUMNS(*)) FROM dim_location) UNPIVOT (filled FOR column_name IN (*))
    UNION ALL FROM (SELECT count(COLUMNS(*)) FROM fact_trips) UNPIVOT (filled FOR column_name IN (*))
)
SELECT table_name, column_name, position::INTEGER AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type,
       row_count, row_count - filled AS null_count
FROM described JOIN counted USING (column_name)
