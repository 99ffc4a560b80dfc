-- The keys that each of the six referring trip columns may hold.
SELECT 'vendorID' AS column_name, unnest(generate_series(1, 4)) AS key
UNION ALL SELECT 'paymentType', unnest(generate_series(1, 6))
UNION ALL SELECT 'rateCodeID', unnest(generate_series(1, 6))
UNION ALL SELECT 'tripType', unnest(generate_series(1, 2))
UNION ALL SELECT unnest(['puLocationId', 'doLocationId']), LocationID FROM taxi_zones
