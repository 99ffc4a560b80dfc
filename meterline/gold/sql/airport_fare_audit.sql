SELECT rateCodeID AS rate_code_key, vendorID AS vendor_key,
       date_trunc('month', trip_date)::DATE AS month_start,
       count(*) AS trip_count, favg(fareAmount) AS avg_fare,
       IF(rateCodeID = 2, count(*) FILTER (fareAmount > 52), NULL) AS above_flat,
       IF(rateCodeID = 2, count(*) FILTER (fareAmount < 52), NULL) AS below_flat,
       IF(rateCodeID = 2, fsum(greatest(fareAmount - 52, 0)), NULL) AS overcharge
FROM {{valid_trips}}
WHERE rateCodeID IN (2, 3) AND fareAmount IS NOT NULL
GROUP BY 1, 2, 3
