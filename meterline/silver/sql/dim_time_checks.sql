WITH dim_time AS {{dim_time_build}}
SELECT count(*) AS row_count, count(*) - count(datetime) AS null_datetimes,
       (SELECT count(*) FROM (SELECT time_key FROM dim_time GROUP BY 1 HAVING count(*) > 1))
           AS duplicate_time_keys,
       min(datetime) AS min_datetime, max(datetime) AS max_datetime
FROM dim_time
