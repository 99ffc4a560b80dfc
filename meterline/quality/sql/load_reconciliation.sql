SELECT sourceFile, count(*) AS bronze_rows,
       count(*) FILTER (reasons LIKE 'time%') AS no_time,
       count(*) FILTER (reasons LIKE 'duration%') AS bad_duration,
       count(*) FILTER (reasons LIKE 'distance%') AS bad_distance,
       count(*) FILTER (reasons LIKE 'amount%') AS bad_amount,
       count(*) FILTER (reasons = '') AS fact_rows,
       coalesce(fsum(totalAmount), 0) AS bronze_amount,
       fsum(IF(reasons = '', totalAmount, 0)) AS fact_amount
FROM {{judged_trips}}
GROUP BY sourceFile
