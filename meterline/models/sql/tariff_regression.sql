-- Solved by partialling out: fare and minutes are each freed of miles, then fitted to one another.
WITH metered AS (
    SELECT year(trip_date)::INTEGER AS year, quarter(trip_date)::INTEGER AS quarter,
           fareAmount AS fare, tripDistance AS miles, seconds / 60 AS mins
    FROM {{valid_trips}} WHERE rateCodeID = 1 AND fareAmount > 0
), freed AS (
    SELECT *,
           fare - regr_intercept(fare, miles) OVER q - regr_slope(fare, miles) OVER q * miles AS fare_left,
           mins - regr_intercept(mins, miles) OVER q - regr_slope(mins, miles) OVER q * miles AS mins_left
    FROM metered WINDOW q AS (PARTITION BY year, quarter)
), fitted AS (
    SELECT *, IF(min(miles) OVER q < max(miles) OVER q AND max(abs(mins_left)) OVER q > 1e-9,
                 sum(fare_left * mins_left) OVER q / sum(mins_left ** 2) OVER q, NULL) AS slope
    FROM freed WINDOW q AS (PARTITION BY year, quarter)
)
SELECT year, quarter, count(*) AS trip_count,
       regr_intercept(fare - slope * mins, miles) AS base_fare,
       regr_slope(fare - slope * mins, miles) AS per_mile, any_value(slope) AS per_minute,
       sqrt(avg((fare_left - slope * mins_left) ** 2)) AS rmse
FROM fitted
GROUP BY year, quarter
HAVING count(*) >= 30
