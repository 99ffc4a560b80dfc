SELECT table_name, grain, count(*) AS row_count, sum(trips)::BIGINT AS trip_count,
       fsum(amount) AS revenue, max(trips) AS max_trips
FROM (
    SELECT 'gold_calendar_rollup', level, trip_count, revenue FROM {{gold_calendar_rollup}}
    UNION ALL
    SELECT 'gold_geography_rollup', role || ':' || level, trip_count, revenue
    FROM {{gold_geography_rollup}}
    UNION ALL
    SELECT 'gold_kpi_cube', rolled_up::VARCHAR, trip_count, revenue FROM {{gold_kpi_cube}}
    UNION ALL
    SELECT 'gold_monthly_growth', 'month', trip_count, revenue FROM {{gold_monthly_growth}}
) AS gold(table_name, grain, trips, amount)
GROUP BY ALL
