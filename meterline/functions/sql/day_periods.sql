-- The period of the day that each hour belongs to.
SELECT CAST(h AS INTEGER) AS hour_of_day,
       CASE WHEN h < 6 THEN 'Late Night' WHEN h < 10 THEN 'Morning Rush' WHEN h < 16 THEN 'Midday'
            WHEN h < 20 THEN 'Evening Rush' ELSE 'Night' END AS time_period
FROM range(24) AS hours(h)
