SELECT vendorID, lpepPickupDatetime, lpepDropoffDatetime, puLocationId, doLocationId,
       revision_id, is_deleted,
       (SELECT count(*) FROM {{keyed_trips}} AS trips WHERE trips.trip_key = winners.trip_key)
           AS rows_before,
       IF(is_deleted, 0, 1)::BIGINT AS rows_after, IF(is_deleted, NULL, totalAmount) AS totalAmount
FROM {{winning_revisions}} AS winners
