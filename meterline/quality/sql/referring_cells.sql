-- The cells of the six columns that refer to a dimension, with the key that each names.
SELECT *, TRY_CAST(regexp_extract(value, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS key
FROM {{trip_cells}}
WHERE column_name IN ('vendorID', 'paymentType', 'rateCodeID', 'tripType', 'puLocationId', 'doLocationId')
