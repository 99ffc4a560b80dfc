SELECT table_name, phase, DATE '2017-04-04' AS run_date, row_count
FROM (
    SELECT 'dim_time' AS table_name, 1 AS phase, count(*) AS row_count FROM {{dim_time_build}}
    UNION ALL SELECT 'dim_location', 1, count(*) FROM taxi_zones
    UNION ALL SELECT 'dim_' || dimension, 1, count(*) FROM {{code_labels}} GROUP BY dimension
    UNION ALL SELECT 'fact_trips', 2, count(*) FROM {{valid_trips}}
    UNION ALL SELECT 'quality_report', 3, 24
)
