WITH edition AS (
    SELECT DISTINCT ON (LocationID) LocationID AS location_id, * EXCLUDE (LocationID)
    FROM {{zone_records}} WHERE LocationID IS NOT NULL ORDER BY LocationID, line_no DESC
), stored AS {{dim_location_build}}
SELECT *, 'retired' AS status FROM stored ANTI JOIN edition USING (location_id)
UNION ALL
SELECT location_key, location_id, e.Borough, e.Zone, e.service_zone,
       IF([e.Borough, e.Zone, e.service_zone] IS DISTINCT FROM [s.borough, s.zone, s.service_zone],
          'updated', 'unchanged')
FROM stored AS s JOIN edition AS e USING (location_id)
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY location_id), location_id,
       Borough, Zone, service_zone, 'inserted'
FROM edition ANTI JOIN stored USING (location_id)
