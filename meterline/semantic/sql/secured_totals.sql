WITH valid AS {{valid_trips}}
SELECT principal, count(DISTINCT location_id) AS granted_zones, count(totalAmount) AS visible_trips,
       coalesce(fsum(totalAmount), 0) AS visible_revenue,
       count(totalAmount) / nullif((SELECT count(*) FROM valid), 0) AS visible_share
FROM (SELECT DISTINCT * FROM zone_grants WHERE principal IS NOT NULL)
LEFT JOIN valid ON pickup_zone_id = location_id
GROUP BY principal
