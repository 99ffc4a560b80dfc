SELECT grouping(vendorID, paymentType, time_period, is_weekend)::INTEGER AS rolled_up,
       vendorID AS vendor_key, paymentType AS payment_type_key, time_period, is_weekend,
       count(*) AS trip_count, fsum(totalAmount) AS revenue,
       fsum(totalAmount) / fsum(tripDistance) AS revenue_per_mile,
       fsum(tripDistance) * 3600 / sum(seconds) AS mph,
       fsum(coalesce(tipAmount, 0) * 100) FILTER (fareAmount > 0)
           / fsum(fareAmount) FILTER (fareAmount > 0) AS tip_percentage
FROM (SELECT *, isodow(trip_date) >= 6 AS is_weekend FROM {{valid_trips}})
GROUP BY CUBE (vendorID, paymentType, time_period, is_weekend)
HAVING count(*) > 0
