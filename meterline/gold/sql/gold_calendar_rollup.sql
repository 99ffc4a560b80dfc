SELECT ['day', 'month', 'quarter', 'year', 'all'][1 + bit_count(grouping(y, q, m, d))] AS level,
       y::INTEGER AS year, q::INTEGER AS quarter, m::INTEGER AS month, d::INTEGER AS day,
       count(*) AS trip_count, coalesce(sum(passengerCount), 0)::BIGINT AS passengers,
       fsum(tripDistance) AS distance, fsum(totalAmount) AS revenue,
       coalesce(fsum(tipAmount), 0) AS tips
FROM (
    SELECT *, year(trip_date) AS y, quarter(trip_date) AS q, month(trip_date) AS m, day(trip_date) AS d
    FROM {{valid_trips}}
)
GROUP BY ROLLUP (y, q, m, d)
HAVING count(*) > 0
