SELECT time_key, date_trunc('minute', datetime) AS minute_start, date, hour, dayofweek, is_weekend,
       time_period, is_holiday, count(*) AS instants
FROM {{dim_time_build}}
GROUP BY ALL
