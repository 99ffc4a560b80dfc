SELECT vendorID, count(*) AS row_count, max(landedAt) AS last_landed,
       count(*) FILTER (lpepPickupDatetime > landedAt) AS future_rows,
       count(*) FILTER (landedAt > lpepPickupDatetime + INTERVAL 192 HOUR) AS late_rows,
       max(lpepPickupDatetime) FILTER (lpepPickupDatetime <= landedAt) AS latest_pickup,
       date_diff('microsecond', latest_pickup, TIMESTAMP '2017-04-04 02:00:00') / 3.6e9 AS lag_hours,
       coalesce(lag_hours > 168, true) AS is_stale
FROM green_trips
GROUP BY vendorID
