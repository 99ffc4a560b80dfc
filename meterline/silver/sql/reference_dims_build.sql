SELECT *,
       IF(dimension = 'rate_code', IF(id = 2, 52, 0), NULL)::DOUBLE AS flat_fare_amount,
       DATE '2017-04-04' AS created_date,
       IF(dimension = 'rate_code', NULL, true) AS is_active,
       IF(dimension = 'rate_code', id IN (2, 3), NULL) AS is_airport_rate,
       (SELECT count(*) FROM green_trips
        WHERE id = CASE dimension WHEN 'payment_type' THEN paymentType WHEN 'vendor' THEN vendorID
                                  WHEN 'rate_code' THEN rateCodeID ELSE tripType END) AS trip_rows
FROM {{code_labels}}
