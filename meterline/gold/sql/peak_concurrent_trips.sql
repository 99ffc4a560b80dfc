WITH spans AS (
    SELECT date_trunc('second', lpepPickupDatetime) AS begins,
           date_trunc('second', lpepDropoffDatetime) AS ends
    FROM {{valid_trips}}
), pieces AS (
    SELECT trip_date, greatest(begins, trip_date) AS begins, least(ends, trip_date + 1) AS ends
    FROM (SELECT *, unnest([begins::DATE, begins::DATE + 1]) AS trip_date FROM spans) AS dated
    WHERE dated.ends > trip_date
), levels AS (
    SELECT trip_date, moment, count(*) AS under_way
    FROM (SELECT DISTINCT trip_date, begins AS moment FROM pieces) JOIN pieces USING (trip_date)
    WHERE begins <= moment AND moment < ends
    GROUP BY ALL
)
SELECT trip_date, max(under_way) AS peak_trips, first(moment ORDER BY under_way DESC, moment) AS peak_at,
       (SELECT sum(date_diff('second', begins, ends)) FROM pieces
        WHERE pieces.trip_date = levels.trip_date)::BIGINT AS busy_seconds
FROM levels
GROUP BY trip_date
