SELECT puLocationId, storeAndFwdFlag,
       count(vendorID) AS count_vendorID, count(rateCodeID) AS count_rateCodeID,
       sum(passengerCount)::BIGINT AS sum_passengerCount,
       fsum(COLUMNS('tripDistance|.*itude')) AS "sum_\0",
       sum(paymentType)::BIGINT AS sum_paymentType,
       fsum(COLUMNS('.*Amount|extra|mtaTax|ehailFee')) AS "sum_\0",
       sum(tripType)::BIGINT AS sum_tripType
FROM green_trips
GROUP BY puLocationId, storeAndFwdFlag
