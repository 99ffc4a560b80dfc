WITH dim_time AS {{dim_time_build}}, dim_location AS {{dim_location_build}},
fact_trips AS {{fact_trips_build}},
time_checks AS (
    SELECT count(*) AS row_count,
           (SELECT count(*) FROM (SELECT 1 FROM dim_time GROUP BY datetime HAVING count(*) > 1))
               AS duplicate_keys
    FROM dim_time
), location_checks AS (
    SELECT count(*) AS row_count,
           (SELECT count(*) FROM (SELECT 1 FROM dim_location GROUP BY location_key HAVING count(*) > 1))
               AS duplicate_keys
    FROM dim_location
), orphans AS (
    SELECT pickup_time_key NOT IN (SELECT time_key FROM dim_time) AS pickup_time_key,
           dropoff_time_key NOT IN (SELECT time_key FROM dim_time) AS dropoff_time_key,
           pickup_location_key > (SELECT count(*) FROM dim_location) AS pickup_location_key,
           dropoff_location_key > (SELECT count(*) FROM dim_location) AS dropoff_location_key,
           vendor_key NOT BETWEEN 1 AND 4 AS vendor_key,
           payment_type_key NOT BETWEEN 1 AND 6 AS payment_type_key,
           rate_code_key NOT BETWEEN 1 AND 6 AS rate_code_key,
           trip_type_key NOT BETWEEN 1 AND 2 AS trip_type_key
    FROM fact_trips
), fact_checks AS (
    FROM (SELECT count(*) AS row_count,
                 (SELECT count(*) FROM (SELECT 1 FROM fact_trips GROUP BY trip_id HAVING count(*) > 1))
                     AS duplicate_keys,
                 count(*) FILTER (age < 0) AS future_rows, min(age) FILTER (age >= 0) AS age_days,
                 count(*) - count(COLUMNS('.*_key')) AS "null:\0"
          FROM (SELECT *, DATE '2017-04-04' - pickup_datetime::DATE AS age FROM fact_trips))
    POSITIONAL JOIN (SELECT count(nullif(COLUMNS('.*_key'), false)) AS "orphan:\0" FROM orphans)
), checks AS (
    SELECT 'dim_time' AS table_name, * FROM time_checks UNPIVOT (value FOR check_name IN (*))
    UNION ALL SELECT 'dim_location', * FROM location_checks UNPIVOT (value FOR check_name IN (*))
    UNION ALL SELECT 'fact_trips', * FROM fact_checks UNPIVOT INCLUDE NULLS (value FOR check_name IN (*))
)
SELECT *, coalesce(CASE check_name WHEN 'row_count' THEN value > 0 WHEN 'age_days' THEN value <= 7
                                   ELSE value = 0 END, false) AS passed
FROM checks
