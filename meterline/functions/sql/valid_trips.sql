-- The trips that reach the fact, with the date and the period of the day of their pickup.
SELECT *, CAST(lpepPickupDatetime AS DATE) AS trip_date
FROM {{zoned_trips}} JOIN {{day_periods}} ON hour_of_day = hour(lpepPickupDatetime)
WHERE seconds BETWEEN 1 AND 28799
  AND tripDistance > 0 AND tripDistance < 100
  AND totalAmount > 0 AND totalAmount < 1000
