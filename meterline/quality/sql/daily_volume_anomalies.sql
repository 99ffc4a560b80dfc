WITH daily AS (
    SELECT trip_date, count(*) AS n FROM {{valid_trips}} GROUP BY 1
), dates AS (
    SELECT DISTINCT trip_date + 7 * unnest([0, 1, 2, 3, 4, 5]) AS trip_date FROM daily
), expected AS (
    SELECT back.trip_date, median(coalesce(n, 0))::BIGINT AS expected_trips
    FROM (SELECT *, trip_date - unnest([7, 14, 21, 28, 35]) AS earlier FROM dates) AS back
    LEFT JOIN daily ON daily.trip_date = earlier
    GROUP BY 1
)
SELECT trip_date, coalesce(n, 0) AS trip_count, expected_trips,
       CASE WHEN expected_trips = 0 THEN 'new' WHEN trip_count < expected_trips / 2 THEN 'low'
            WHEN trip_count > expected_trips * 2 THEN 'high' ELSE 'normal' END AS status
FROM expected LEFT JOIN daily USING (trip_date)
WHERE trip_date <= DATE '2017-04-04' AND (n > 0 OR expected_trips > 0)
