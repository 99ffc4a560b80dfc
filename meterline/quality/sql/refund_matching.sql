SELECT *, least(refund_rows, charge_rows) AS matched_rows,
       amount * (refund_rows - matched_rows) AS unmatched_amount
FROM (
    SELECT vendorID, lpepPickupDatetime, lpepDropoffDatetime, puLocationId, doLocationId,
           abs(totalAmount) AS amount, count(*) FILTER (totalAmount < 0) AS refund_rows,
           count(*) FILTER (totalAmount > 0) AS charge_rows
    FROM green_trips GROUP BY ALL
)
WHERE refund_rows > 0
