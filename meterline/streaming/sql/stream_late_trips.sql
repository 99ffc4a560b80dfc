SELECT message_id, received_at, lpepDropoffDatetime AS dropoff_datetime,
       max(lpepDropoffDatetime) OVER (ORDER BY received_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS frontier,
       date_diff('microsecond', lpepDropoffDatetime, frontier) // 1000000 AS seconds_behind
FROM (SELECT DISTINCT * FROM trip_feed WHERE lpepDropoffDatetime <= received_at)
QUALIFY lpepDropoffDatetime < frontier - INTERVAL 1 HOUR
