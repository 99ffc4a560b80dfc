-- What each monthly folder holds, whatever its files are.
SELECT puYear, puMonth, count(*) AS row_count, count(*) / avg(count(*)) OVER () AS skew,
       min(lpepPickupDatetime) AS min_pickup, max(lpepPickupDatetime) AS max_pickup,
       count(*) FILTER (year(lpepPickupDatetime) <> puYear OR month(lpepPickupDatetime) <> puMonth)
           AS misfiled_rows
FROM green_trips
GROUP BY puYear, puMonth
