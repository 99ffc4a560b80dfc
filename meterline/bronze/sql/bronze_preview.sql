SELECT lpepPickupDatetime, lpepDropoffDatetime
FROM green_trips
ORDER BY 1 NULLS LAST, 2 NULLS LAST
LIMIT 10
