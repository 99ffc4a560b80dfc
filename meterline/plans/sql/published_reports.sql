SELECT report, position::INTEGER AS position, trip_date, code, datetime, time_key, trip_count,
       avg_distance, avg_amount, avg_duration_minutes
FROM (
    SELECT 'daily' AS report, row_number() OVER (ORDER BY trip_date DESC) AS position, *
    FROM {{latest_days_summary}}
    UNION ALL BY NAME
    SELECT 'payment' AS report, payment_type_key AS code, *,
           row_number() OVER (ORDER BY trip_count DESC, payment_type_key NULLS FIRST) AS position
    FROM {{payment_type_summary}}
    UNION ALL BY NAME
    SELECT 'vendor' AS report, vendor_key AS code, *,
           row_number() OVER (ORDER BY trip_count DESC, vendor_key NULLS FIRST) AS position
    FROM {{vendor_summary}}
    UNION ALL BY NAME
    SELECT 'times' AS report, row_number() OVER (ORDER BY datetime DESC) AS position, *
    FROM {{dim_time_latest}}
)
