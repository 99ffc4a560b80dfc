SELECT pickup_zone_id AS zone_id, vendorID AS vendor_key, lpepPickupDatetime AS pickup_datetime,
       lpepDropoffDatetime AS dropoff_datetime, tripDistance AS trip_distance,
       totalAmount AS total_amount
FROM {{valid_trips}}
WHERE pickup_zone_id IN (SELECT location_id FROM zone_grants WHERE principal = 'analyst_001')
