SELECT datetime, strftime(datetime, '%Y%m%d%H%M')::BIGINT AS time_key,
       IF(min(landedAt) < TIMESTAMP '2017-01-01', 1, 2) AS load_no
FROM (SELECT unnest([lpepPickupDatetime, lpepDropoffDatetime]) AS datetime, landedAt FROM green_trips)
WHERE datetime IS NOT NULL
GROUP BY datetime
