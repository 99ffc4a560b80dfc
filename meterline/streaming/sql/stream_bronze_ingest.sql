SELECT sourceFile, count(*) AS row_count, min(lpepPickupDatetime) AS min_pickup,
       max(lpepPickupDatetime) AS max_pickup, coalesce(fsum(totalAmount), 0) AS total_amount
FROM green_trips
GROUP BY sourceFile
