SELECT sourceFile, vendorID, lpepPickupDatetime, lpepDropoffDatetime, puLocationId, doLocationId,
       round(totalAmount * 100)::BIGINT AS total_cents,
       list_sum([round(coalesce(amount, 0) * 100) FOR amount IN [
           fareAmount, extra, mtaTax, tipAmount, tollsAmount, ehailFee,
           TRY_CAST(regexp_extract(improvementSurcharge, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)
       ]])::BIGINT AS expected_cents,
       total_cents - expected_cents AS difference_cents
FROM green_trips
WHERE abs(difference_cents) > 1
