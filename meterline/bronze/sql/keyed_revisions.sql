-- Every revision with its trip key as one value, in which null equals null.
SELECT *, json_array(vendorID, lpepPickupDatetime, lpepDropoffDatetime, puLocationId,
                     doLocationId)::VARCHAR AS trip_key
FROM trip_revisions
