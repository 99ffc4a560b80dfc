SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT upload_id) AS upload_count,
       min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen,
       field_name IN (SELECT column_name FROM {{trip_column_names}}) AS is_declared
FROM {{upload_fields}}
GROUP BY field_name, json_type
