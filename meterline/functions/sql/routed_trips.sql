-- Valid trips whose two zone ids are readable.
SELECT * FROM {{valid_trips}} WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
