-- The cells of the nine categorical columns.
SELECT * FROM {{trip_cells}}
WHERE column_name IN ('vendorID', 'passengerCount', 'puLocationId', 'doLocationId', 'rateCodeID',
                      'storeAndFwdFlag', 'paymentType', 'improvementSurcharge', 'tripType')
