-- The names and types of the 23 trip columns.
SELECT column_name, column_type FROM (DESCRIBE FROM {{bronze_trips_load}})
