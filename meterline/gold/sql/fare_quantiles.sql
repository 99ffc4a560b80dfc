SELECT rateCodeID AS rate_code_key, count(*) AS trip_count, min(fareAmount) AS min_fare,
       quantile_cont(fareAmount, 0.25) AS p25, quantile_cont(fareAmount, 0.5) AS p50,
       quantile_cont(fareAmount, 0.75) AS p75, quantile_cont(fareAmount, 0.95) AS p95,
       quantile_cont(fareAmount, 0.99) AS p99, max(fareAmount) AS max_fare
FROM {{valid_trips}}
WHERE fareAmount IS NOT NULL
GROUP BY 1
