WITH stored AS (
    FROM {{bronze_trips_load}}
    UNION ALL SELECT * EXCLUDE (line_id, failed_fields) FROM {{uploads_conform}}
), counts AS (
    SELECT column_name, false AS is_added, non_null_count
    FROM (SELECT count(COLUMNS(*)) FROM stored) UNPIVOT (non_null_count FOR column_name IN (*))
    UNION ALL
    SELECT lower(field_name), true, count(DISTINCT line_id) FILTER (json_type <> 'null')
    FROM {{upload_fields}}
    WHERE lower(field_name) NOT IN (SELECT lower(column_name) FROM {{trip_column_names}})
    GROUP BY 1
)
SELECT column_name, is_added, (SELECT count(*) FROM stored) AS row_count, non_null_count FROM counts
