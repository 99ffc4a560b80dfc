-- Each run's report, as a full rebuild from everything that had arrived by then.
WITH runs(run_date, cutoff) AS (
    VALUES (DATE '2017-04-01', TIMESTAMP '2017-04-01 02:00:00'),
           (DATE '2017-04-06', TIMESTAMP '2017-04-06 02:00:00'),
           (DATE '2017-04-10', TIMESTAMP 'infinity')
), arrived AS (
    SELECT *, json_array(vendorID, lpepPickupDatetime, lpepDropoffDatetime, puLocationId,
                         doLocationId)::VARCHAR AS trip_key
    FROM runs JOIN (
        FROM green_trips
        UNION ALL BY NAME
        SELECT typed.*, uploaded_at AS landedAt
        FROM {{uploads_conform}} AS typed JOIN trip_uploads USING (line_id)
    ) ON landedAt < cutoff
), winners AS (
    SELECT * FROM runs JOIN {{keyed_revisions}} ON batch_date < cutoff
    QUALIFY row_number() OVER (PARTITION BY run_date, trip_key
                               ORDER BY issued_at DESC, revision_id DESC) = 1
), bronze AS (
    FROM arrived ANTI JOIN winners USING (run_date, trip_key)
    UNION ALL BY NAME
    FROM winners WHERE NOT is_deleted
)
SELECT run_date, trip_date, count(*) AS trip_count, fsum(totalAmount) AS total_amount,
       round(favg(tripDistance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_distance,
       round(favg(totalAmount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_amount,
       round(favg(round(seconds / 60, 2))::DECIMAL(18, 9), 2)::DOUBLE AS avg_duration_minutes,
       count(*) FILTER (pickup_zone_id IN (SELECT LocationID FROM taxi_zones)) AS located_trips
FROM (WITH green_trips AS (FROM bronze) FROM {{valid_trips}})
GROUP BY ALL
