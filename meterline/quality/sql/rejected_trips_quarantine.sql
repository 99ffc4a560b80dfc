SELECT sourceFile, vendorID, lpepPickupDatetime, lpepDropoffDatetime, puLocationId, doLocationId,
       tripDistance, totalAmount, reasons
FROM {{judged_trips}}
WHERE reasons <> ''
