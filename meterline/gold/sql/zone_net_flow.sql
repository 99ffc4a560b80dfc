WITH valid AS {{valid_trips}}, counts AS (
    SELECT LocationID AS zone_id, h::INTEGER AS hour_of_day,
           (SELECT count(*) FROM valid
            WHERE pickup_zone_id = LocationID AND hour(lpepPickupDatetime) = h) AS departures,
           (SELECT count(*) FROM valid
            WHERE dropoff_zone_id = LocationID AND hour(lpepDropoffDatetime) = h) AS arrivals
    FROM (SELECT LocationID, unnest(range(24)) AS h FROM taxi_zones)
)
SELECT *, arrivals - departures AS net_flow,
       sum(arrivals - departures) OVER (PARTITION BY zone_id ORDER BY hour_of_day)::BIGINT AS running_net
FROM counts
