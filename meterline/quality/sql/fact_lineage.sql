SELECT trip_date, sourceFile AS source_file, count(*) AS trip_count, fsum(totalAmount) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_date) AS day_share,
       max(landedAt) AS last_landed
FROM {{valid_trips}}
GROUP BY trip_date, sourceFile
