WITH both_states AS (
    SELECT *, false AS is_after FROM green_trips
    UNION ALL BY NAME SELECT *, true AS is_after FROM {{trips_upsert}}
), totals AS (
    SELECT lpepPickupDatetime::DATE AS trip_date,
           count(*) FILTER (NOT is_after) AS trips_before, count(*) FILTER (is_after) AS trips_after,
           fsum(IF(is_after, 0, totalAmount)) AS amount_before,
           fsum(IF(is_after, totalAmount, 0)) AS amount_after
    FROM both_states
    WHERE date_diff('second', date_trunc('second', lpepPickupDatetime),
                    date_trunc('second', lpepDropoffDatetime)) BETWEEN 1 AND 28799
      AND tripDistance > 0 AND tripDistance < 100 AND totalAmount > 0 AND totalAmount < 1000
    GROUP BY 1
)
SELECT *, EXISTS (FROM trip_revisions WHERE lpepPickupDatetime::DATE = trip_date) AS is_touched
FROM totals
